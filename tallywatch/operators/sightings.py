"""Find values missing from a history table and the first occurrence of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.packing import pack_numbers, unpack_number
from tallywatch.schemas import DECIMAL_TYPE, SERIES_KEY


def get_first_occurrences(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each distinct key with its earliest ``ts``."""
    return df.groupBy(*key_cols).agg(F.min("ts").alias("ts"))


def get_new_occurrences(
    df: DataFrame, history: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the :func:`get_first_occurrences` rows whose key is not in ``history``.

    The key must include the sheet, the territory and at least one decimal column. Keys containing
    nulls never match ``history``. A single shuffle handles both deduplication and the lookup. It
    co-locates a territory's rows, which are similar and therefore compress well.
    """
    decimal_cols = [
        name for name, dtype in df.select(*key_cols).dtypes if dtype == DECIMAL_TYPE
    ]
    other_cols = [name for name in key_cols if name not in decimal_cols]
    packed_col = "_".join(decimal_cols)
    incoming = df.select(*key_cols, "ts", F.lit(False).alias("is_seen"))
    existing = history.select(*key_cols, F.lit(True).alias("is_seen")).dropna()
    return (
        incoming.unionByName(existing, allowMissingColumns=True)
        .select(
            *other_cols, pack_numbers(decimal_cols).alias(packed_col), "ts", "is_seen"
        )
        .repartition(*SERIES_KEY)
        .groupBy(*other_cols, packed_col)
        .agg(F.min("ts").alias("ts"), F.bool_or("is_seen").alias("is_seen"))
        .where(~F.col("is_seen"))
        .withColumns(
            {
                name: unpack_number(F.col(packed_col), i)
                for i, name in enumerate(decimal_cols)
            }
        )
        .select(*key_cols, "ts")
    )
