"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input directory. All stages except
the last only filter rows and preserve extra columns. Every stage accepts empty input.
Null text is treated as empty: it is non-toxic, deduplicates to one row and produces no tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm.decontamination import drop_contaminated
from tallywatch.llm.exact_dedup import drop_exact_duplicates
from tallywatch.llm.jaccard import drop_near_copies
from tallywatch.llm.queries import token_digests, training_labels
from tallywatch.llm.tables import BENCHMARK, DOCUMENTS
from tallywatch.llm.toxicity import drop_toxic, train_toxicity
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``; drop rows scoring >= 0.7."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_copies(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, packed ``token_ids``, token count and round-trip digests."""
    return token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
