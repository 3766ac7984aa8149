"""Helpers for joining operator results back to the input DataFrame, whatever its schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Estimated size of a row of a few numeric columns in a join's hash table.
NARROW_ROW_BYTES = 64

# A hot key must have more than 1 / MAX_HEAVY_KEYS of all rows, which bounds the number of hot keys.
MAX_HEAVY_KEYS = 4_096


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def broadcast_if_small(
    lookup: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Broadcast a materialized lookup if its estimated size is small; otherwise return it as is.

    ``extra_bytes`` is the per-row size of any string and array columns.
    """
    row_bytes = F.lit(NARROW_ROW_BYTES)
    if extra_bytes is not None:
        row_bytes += F.coalesce(extra_bytes, F.lit(0))
    n_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup) if n_bytes <= MAX_BROADCAST_BYTES else lookup


def with_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Set column ``name`` to the lookup value for each row's key, or null if there is no match.

    ``lookup`` must have two columns: a unique key and its value.
    """
    value_column = unused_column_name(df, "value")
    joined = _null_safe_join(
        df, key, lookup.withColumnRenamed(lookup.columns[1], value_column), "left"
    )
    return joined.withColumn(name, F.col(value_column)).drop(value_column)


def semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column DataFrame ``keys``."""
    return _null_safe_join(df, key, keys, "left_semi")


def anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the single-column DataFrame ``keys``."""
    return _null_safe_join(df, key, keys, "left_anti")


def find_hot_keys(df: DataFrame, key: Column, min_rows: int) -> DataFrame:
    """Return keys with a large share of the rows (at least ``min_rows``), marked for broadcast."""
    threshold = max(min_rows, df.count() // MAX_HEAVY_KEYS + 1)
    counts = df.groupBy(key.alias("key")).count()
    return F.broadcast(
        materialize(counts.where(F.col("count") >= threshold).select("key"))
    )


def sample_training_rows(df: DataFrame, hash_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hashing one column, avoiding a full sort."""
    fraction = min((2 * max_rows + 100) / (df.count() + 1), 1)
    sample_hash = F.pmod(F.xxhash64(hash_column), F.lit(1 << 53))
    candidates = df.where(sample_hash < fraction * (1 << 53)).distinct()
    return materialize(candidates.orderBy(sample_hash, *df.columns).limit(max_rows))


def _null_safe_join(
    df: DataFrame, key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Join with null-safe key equality.

    Also joining on the key's hash lets a hot key be split, as in ``skew.skew_aware_join``.
    """
    left_key = unused_column_name(df, "key")
    right_key = unused_column_name(df, "found_key")
    condition = F.col(left_key).eqNullSafe(F.col(right_key)) & (
        F.hash(left_key) == F.hash(right_key)
    )
    return (
        df.withColumn(left_key, key)
        .join(lookup.withColumnRenamed(lookup.columns[0], right_key), condition, how)
        .drop(left_key, right_key)
    )
