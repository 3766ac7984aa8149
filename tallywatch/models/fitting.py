"""Shared model utilities for group-mean features, training and scoring.

Each model passes its examples in a single DataFrame, where ``training`` flags the training rows
and ``label`` is the target. Labels of non-training rows are never used here.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize

# Light regularization keeps the fit stable when features are constant or collinear.
L2_PENALTY = 1e-3

# Round scores to this many decimals so that results don't depend on task completion order.
DECIMALS = 6


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` to limit the influence of outliers such as typos."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def with_peer_mean(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    value: Column,
    prior: Column,
    prior_weight: float,
) -> DataFrame:
    """Add the leave-one-out mean of ``value`` over the training rows with the same keys.

    Excluding a training row from its own mean keeps the feature consistent between training and
    scoring. The mean is smoothed toward ``prior`` with ``prior_weight`` pseudo-observations.
    """
    is_training = F.col("training")
    groups = df.where(is_training).groupBy(*keys)
    group_stats = groups.agg(F.sum(value).alias("_sum"), F.count("*").alias("_n"))
    peer_sum = F.coalesce("_sum", F.lit(0.0)) - F.when(is_training, value).otherwise(
        0.0
    )
    n_peers = F.coalesce("_n", F.lit(0)) - is_training.cast("int")
    mean = (peer_sum + prior_weight * prior) / (n_peers + prior_weight)
    return (
        skew_aware_join(df, group_stats, keys)
        .withColumn(output_col, mean)
        .drop("_sum", "_n")
    )


def clamped_log_diff(log_start: Column, log_end: Column) -> Column:
    """Return the difference between two log counts, clamped to the models' target range [-1, 1]."""
    return clamp(log_end - log_start, -1, 1)


def predict_count(
    df: DataFrame, log_baseline: Column, features: Sequence[Column]
) -> DataFrame:
    """Fit a linear regression and return the non-training rows with their ``predicted`` count.

    ``label`` is the :func:`clamped_log_diff` from ``log_baseline``. With no training rows, the
    predicted difference is 0.
    """
    train_df, scoring_df = _split(df, features)
    if train_df.isEmpty():
        scoring_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        scoring_df = (
            LinearRegression(solver="normal", regParam=L2_PENALTY)
            .fit(train_df)
            .transform(scoring_df)
        )
    log_diff = F.round(clamp(F.col("prediction"), -1, 1), DECIMALS)
    return scoring_df.withColumn(
        "predicted", F.expm1(F.greatest(log_baseline + log_diff, F.lit(0.0)))
    )


def predict_probability(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Fit a logistic regression and return the non-training rows with P(label = 1) as ``chance``.

    Falls back to the Laplace-smoothed positive rate unless the training set has both classes.
    """
    train_df, scoring_df = _split(df, features)
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return scoring_df.withColumn("chance", F.lit((n_positive + 1) / (n_rows + 2)))
    model = LogisticRegression(regParam=L2_PENALTY, tol=1e-4).fit(train_df)
    probability = F.round(vector_to_array("probability")[1], DECIMALS)
    return model.transform(scoring_df).withColumn("chance", probability)


def _split(df: DataFrame, features: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    feature_array = F.array(*[feature.cast("double") for feature in features])
    features_df = materialize(df.withColumn("features", feature_array))
    features_df = features_df.withColumn("features", array_to_vector("features"))
    return features_df.where("training"), features_df.where(~F.col("training"))
