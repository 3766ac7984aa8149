"""Deterministic IDs for stored rows. Each is a content hash, so it is stable across reruns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import add_row_number
from tallywatch.schemas import DAILY_HISTORY_KEY


def add_history_ids(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add an ``id`` to history rows that depends only on their key, not on arrival time."""
    return records.withColumn("id", F.xxhash64(*key_cols))


def add_poll_change_ids(changes: DataFrame) -> DataFrame:
    """Add a post ``id`` and ``ts`` to changes, distinguishing duplicates by cell position."""
    return _add_post_id_and_ts(changes, "row_idx", "col_idx")


def add_snapshot_change_ids(changes: DataFrame) -> DataFrame:
    """Add a post ``id`` and ``ts`` to changes. Duplicates lack a cell position, so are numbered."""
    numbered = add_row_number(
        changes, "copy", order=[], keys=[*DAILY_HISTORY_KEY, "poll_ts"]
    )
    return _add_post_id_and_ts(numbered, "copy").drop("copy")


def _add_post_id_and_ts(changes: DataFrame, *tiebreaker_cols: str) -> DataFrame:
    return changes.withColumns(
        {
            "id": F.xxhash64(*DAILY_HISTORY_KEY, "poll_ts", *tiebreaker_cols),
            "ts": F.col("poll_ts"),
        }
    )
