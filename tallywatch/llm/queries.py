"""Queries that run the operators on the corpus tables, each as ``(spark, data_dir) -> DataFrame``.

Results contain digests instead of long texts, so runs are cheap to store and compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm import bpe, extraction, pii, warc
from tallywatch.llm.decontamination import find_contamination
from tallywatch.llm.exact_dedup import group_exact_duplicates
from tallywatch.llm.jaccard import Similarity, similarity_classes
from tallywatch.llm.rows import empty_if_null
from tallywatch.llm.sharding import assign_shards
from tallywatch.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tallywatch.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from tallywatch.llm.warc.writer import PAGE_ID_FIELD
from tallywatch.sources.scratch import materialize, new_scratch_path
from tallywatch.sources.tables import read_table, read_tables

TOKENIZER_FILE = "word_bpe_49k.json"

N_SHARDS = 24

# Per-record overhead in a shard, in addition to the text.
ID_BYTES = 8

# Number of corpus pages used to train the content model, in addition to the starter pages.
CORPUS_TRAINING_PAGES = 200

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, threshold=0.9)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and report each payload's size, digest and record type."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, PAGES), warc_dir)
    records = materialize(
        warc.read_warc(spark, warc_dir).select(
            F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to",
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        *[F.coalesce(f"original.{name}", name).alias(name) for name in payload_columns],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def token_digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's packed token ids, token count, and id and decoded-text digests.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = (
        tokenizer_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"
    )
    vocabulary = bpe.load_vocabulary(documents.sparkSession, path)
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`token_digests` for all documents, without the token ids."""
    return token_digests(read_table(spark, data_dir, DOCUMENTS)).drop("token_ids")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts adjacent."""
    text = empty_if_null("text")
    size = F.octet_length(text).cast("long") + ID_BYTES
    documents = read_table(spark, data_dir, DOCUMENTS)
    return assign_shards(
        documents, N_SHARDS, [F.xxhash64(text), F.col("doc_id")], size
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    pages = read_table(spark, data_dir, PAGES)
    labelled = extraction.label_by_markup(pages, CORPUS_TRAINING_PAGES)
    model = extraction.train_content_model(
        extraction.starter_pages(spark).unionByName(labelled)
    )
    return extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage, and the items they match."""
    annotated = find_contamination(*read_tables(spark, data_dir, DOCUMENTS, BENCHMARK))
    item_ids = F.coalesce(
        F.col("contamination.item_ids").cast("array<string>"), F.array()
    )
    return annotated.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("contamination.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(item_ids), ","), 256).alias("items_sha256"),
        F.col("contamination").isNotNull().alias("contaminated"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A third of documents are held out for testing."""
    return read_table(spark, data_dir, LABELS).where(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    model = train_toxicity(documents, training_labels(spark, data_dir))
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest for the seed kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    seed_kinds = [kind for kind in pii.PII_RULES if kind != pii.DISCOVERED_KIND]
    return pii.find_personal_data(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ],
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = group_exact_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component of near-duplicates."""
    return similarity_classes(
        read_table(spark, data_dir, DOCUMENTS), NEAR_DUPLICATE_SIMILARITY
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
