"""Skew-tolerant exact deduplication that stays parallel when one text dominates the corpus.

Duplicates are merged in three stages: within each batch before any shuffle, per digest and salt,
and across the survivors of each salt bucket. Every stage compares full texts; the digest is only a
partitioning key. Only hot digests are salted, so nearly all text is shuffled once.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Text
is not trimmed, and null is treated as empty. The row with the smallest id is kept (nulls last).
Fully identical rows are also duplicates, so exactly one of them is kept.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.rows import find_hot_keys, with_lookup_column, empty_if_null
from tallywatch.llm.tasks import prepare_workers, slice_batches
from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize

SALT_BUCKETS = 256

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def group_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` flag and text ``digest``.

    Other columns are ignored, and empty input produces empty output.
    """
    merged = _deduplicate_salted(documents, id_column, text_column, [], digest)
    bucket_window = Window.partitionBy("digest", "salt").orderBy("content")
    is_salted_survivor = F.col("wins") & F.col("salt").isNotNull()
    groups = materialize(
        merged.select(
            "digest",
            "salt",
            F.dense_rank().over(bucket_window).alias("variant"),
            "members",
            "wins",
            F.col("winner").alias("id"),
            F.col("total").alias("n_rows"),
            F.when(is_salted_survivor, F.col("text")).alias("text"),
        )
    )
    join_keys = ["digest", "salt", "variant"]
    salted_results = _select_survivors(
        groups.where(is_salted_survivor), "digest"
    ).select(*join_keys, F.struct("winner", "total", "wins").alias("final"))
    unsalted_result = F.struct(
        F.col("id").alias("winner"),
        F.col("n_rows").alias("total"),
        F.lit(True).alias("wins"),
    )
    return (
        skew_aware_join(groups.where("salt IS NOT NULL"), salted_results, join_keys)
        .unionByName(groups.where("salt IS NULL").withColumn("final", unsalted_result))
        .select(
            "digest", "wins", "final", F.posexplode("members").alias("place", "member")
        )
        .select(
            F.col("member").alias(id_column),
            F.col("final.winner").alias("keep_id"),
            F.col("final.total").alias("group_size"),
            (F.col("final.wins") & F.col("wins") & (F.col("place") == 0)).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Keep one row per distinct text, preserving all columns regardless of their names."""
    aliases = {id_column: "id", text_column: "text"}
    internal_columns = [
        aliases.get(name, f"carried_{i}") for i, name in enumerate(documents.columns)
    ]
    passthrough_columns = [
        name for name in internal_columns if name not in aliases.values()
    ]
    merged = _deduplicate_salted(
        documents.toDF(*internal_columns), "id", "text", passthrough_columns, digest
    ).where("wins")
    salted_survivors = _select_survivors(
        merged.where("salt IS NOT NULL"), "digest"
    ).where("wins")
    return (
        merged.where("salt IS NULL")
        .unionByName(salted_survivors)
        .select(internal_columns)
        .toDF(*documents.columns)
    )


def _normalize_whitespace(text: Column | str) -> Column:
    return F.regexp_replace(empty_if_null(text), _IRREGULAR_WHITESPACE, " ")


def _deduplicate_salted(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    passthrough_columns: list[str],
    digest: Callable[[Column], Column],
) -> DataFrame:
    """Run the first two stages. ``salt`` is null for digests that need no third stage."""
    prepare_workers(documents.sparkSession)
    df = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        *passthrough_columns,
    )
    text_digest = digest(_normalize_whitespace("text"))
    hot_keys = find_hot_keys(df, text_digest, min_rows=2).withColumn(
        "heavy", F.lit(True)
    )
    output_schema = df.withColumn("members", F.array("id")).schema.toNullable()
    batch_deduped = df.mapInArrow(_deduplicate_batches, output_schema).withColumns(
        {"digest": text_digest, "n_rows": F.size("members")}
    )
    # The salt is independent of row order, so a retried task sends each row to the same partition.
    salt = F.when(F.col("heavy"), F.spark_partition_id() % SALT_BUCKETS)
    salted = with_lookup_column(
        batch_deduped, F.col("digest"), hot_keys, "heavy"
    ).withColumn("salt", salt)
    return _select_survivors(salted, "digest", "salt")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the lowest-id row per text in each batch, with the group's sorted ids as ``members``."""
    for batch in batches:
        text_codes = pc.dictionary_encode(batch["text"], null_encoding="encode").indices
        order = pc.sort_indices(
            pa.table({"text": text_codes, "id": batch["id"]}),
            [("text", "ascending"), ("id", "ascending")],
        )
        _, starts = np.unique(text_codes.take(order), return_index=True)
        members = pa.ListArray.from_arrays(
            [*starts, len(batch)], batch["id"].take(order)
        )
        yield from slice_batches(
            [batch.take(order.take(starts)).append_column("members", members)]
        )


def _select_survivors(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Mark one survivor per partition key and normalized text.

    Adds ``wins`` (survivor flag), ``winner`` (survivor id) and ``total`` (group row count).
    """
    order = [F.col("id").asc_nulls_last(), F.col("text").asc_nulls_last()]
    rank_window = Window.partitionBy(*partition_columns, "content").orderBy(*order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.repartition(*partition_columns)
        .withColumn("content", _normalize_whitespace("text"))
        .withColumns(
            {
                "wins": F.row_number().over(rank_window) == 1,
                "winner": F.min("id").over(group_window),
                "total": F.sum("n_rows").over(group_window),
            }
        )
    )
