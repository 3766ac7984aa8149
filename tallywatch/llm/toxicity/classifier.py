"""Infer soft labels from votes, train a linear classifier on them, and score documents."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.rows import broadcast_if_small, empty_if_null, sample_training_rows
from tallywatch.llm.tasks import apply_batch_udf
from tallywatch.llm.toxicity.label_model import LabelModel, fit_label_model
from tallywatch.llm.toxicity.mining import mine_terms
from tallywatch.llm.toxicity.voters import VOTERS, MinedTerms, LexiconMatcher
from tallywatch.operators.skew import broadcast_if_few_rows
from tallywatch.sources.scratch import materialized

# L2 penalty on the weights, relative to the loss summed over all texts.
REGULARIZATION_STRENGTH = 1.0

TOXIC_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are ``bias`` plus the ``weights`` of its features.

    ``label_model`` holds the estimated parameters for each of ``VOTERS``; scoring doesn't use it.
    """

    terms: MinedTerms
    bias: float
    weights: dict[str, float]
    label_model: LabelModel


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 200_000,
    max_terms: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on all documents, using any available ``labels`` (an id and ``toxic``, 0 or 1).

    Up to ``max_labels`` labels, sampled by id hash, are used to mine a lexicon of up to
    ``max_terms`` terms and to stabilize the label model. Null labels, null ids and conflicting
    labels are dropped. With no labels, training relies only on the generic voters; with no
    documents, every text scores 0.5.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), empty_if_null(text_column).alias("text")
    )
    consistent_labels = (
        labels.select(F.col(id_column).alias("id"), "toxic")
        .dropna()
        .groupBy("id")
        .agg(F.avg("toxic").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = sample_training_rows(consistent_labels, "id", max_labels)
    labelled = texts.join(broadcast_if_small(sampled_labels), "id", "left")
    examples = labelled.where("label IS NOT NULL").selectExpr(
        "text", "label = 1 AS toxic"
    )
    with materialized(examples.distinct()) as distinct_examples:
        terms = mine_terms(distinct_examples, max_terms)
    features = apply_batch_udf(
        F.col("text"), "array<string>", lambda: LexiconMatcher(terms)
    )
    counts = (
        labelled.select(features.alias("signs"), "label")
        .groupBy("signs", "label")
        .count()
    )
    with materialized(counts) as feature_counts:
        label_model, soft_labels = _infer_soft_labels(feature_counts)
        return ToxicityModel(
            terms, *_fit_logistic_regression(soft_labels, label_model), label_model
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on each row's full text, preserving other columns.

    Null and empty texts score the same as any text with no features. Requires no shuffle.
    """
    return documents.withColumn("score", _score(model, text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXIC_FROM,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(_score(model, text_column) < threshold)


def _score(model: ToxicityModel, text_column: str) -> Column:
    terms = model.terms
    bias = model.bias
    weights = model.weights

    def make_scorer() -> Callable[[list], list]:
        matcher = LexiconMatcher(terms)
        return lambda texts: [
            bias + sum(weights.get(name, 0.0) for name in features)
            for features in matcher(texts)
        ]

    return 1 / (
        1 + F.exp(-apply_batch_udf(empty_if_null(text_column), "double", make_scorer))
    )


def _infer_soft_labels(feature_counts: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and add ``belief``, the probability that each row is toxic.

    Only distinct vote combinations are collected, so the number of voters bounds driver memory.
    """
    bits = [F.array_contains("signs", voter.name).cast("long") for voter in VOTERS]
    with_votes = feature_counts.withColumn(
        "votes", sum(bit * (1 << i) for i, bit in enumerate(bits))
    )
    vote_counts = (
        with_votes.groupBy("votes", "label")
        .agg(F.sum("count").alias("n_texts"))
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    combinations, labels, n_texts = (
        column.to_numpy() for column in vote_counts.columns
    )
    votes = combinations[:, None] >> np.arange(len(VOTERS)) & 1
    model = fit_label_model(
        votes, n_texts, labels, np.array([voter.guess for voter in VOTERS])
    )

    unique_votes, first_indices = np.unique(combinations, return_index=True)
    posteriors = pa.table(
        {"votes": unique_votes, "belief": model.posterior(votes[first_indices])}
    )
    lookup = feature_counts.sparkSession.createDataFrame(posteriors)
    joined = with_votes.join(broadcast_if_few_rows(lookup, len(posteriors)), "votes")
    return model, joined.select(
        "signs", "count", F.coalesce("label", "belief").alias("belief")
    )


def _fit_logistic_regression(
    soft_labels: DataFrame, label_model: LabelModel
) -> tuple[float, dict[str, float]]:
    """Fit logistic regression, using each row once per class, weighted by its class probability."""
    class_probs = F.array(1 - F.col("belief"), F.col("belief"))
    weighted = soft_labels.select(
        "signs", "count", F.posexplode(class_probs).alias("label", "share")
    )
    with materialized(
        weighted.withColumn("weight", F.col("count") * F.col("share"))
    ) as train_df:
        features = sorted(
            name for name, in train_df.select(F.explode("signs")).distinct().collect()
        )
        class_totals = dict(train_df.groupBy("label").sum("weight").collect())
        if not features or min(class_totals.values()) < 0.5:
            return math.log(label_model.prior[1] / label_model.prior[0]), {}
        vectors = CountVectorizerModel.from_vocabulary(
            features, "signs", "features"
        ).transform(train_df)
        model = LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION_STRENGTH / sum(class_totals.values()),
            standardization=False,
        ).fit(vectors)
    weights = model.coefficients.toArray().round(3).tolist()
    return round(model.intercept, 3), dict(zip(features, weights))
