"""Route each poll according to what it may update.

An *applied* poll replaces its sheet's snapshot and can raise alerts. A poll already superseded by
a later one is routed to *history only*. A *rejected* poll changes nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.daily import ACCEPTED
from tallywatch.operators.skew import skew_aware_join, max_before, scan
from tallywatch.schemas import SHEET_KEY

APPLIED = "applied"
HISTORY_ONLY = "history_only"
REJECTED = "rejected"


def get_latest_polls(df: DataFrame) -> DataFrame:
    """Return the latest ``poll_ts`` for each sheet."""
    return df.groupBy("sheet_id").agg(F.max("poll_ts").alias("poll_ts"))


def mark_newer(polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag a poll as ``newer`` if it is later than its sheet's ``stored`` poll, or none exists."""
    stored_ts = F.col("stored_ts")
    return (
        skew_aware_join(
            polls,
            stored.select("sheet_id", F.col("poll_ts").alias("stored_ts")),
            SHEET_KEY,
        )
        .withColumn("newer", stored_ts.isNull() | (F.col("poll_ts") > stored_ts))
        .drop("stored_ts")
    )


def route_in_poll_order(polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``route`` to inspected daily polls, processing them in ``poll_ts`` order."""
    return (
        mark_newer(polls, stored)
        .withColumn("route", _route(F.col("newer")))
        .drop("newer")
    )


def route_in_landing_order(polls: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a ``route`` to inspected daily polls, processing them in ``landed_ts`` order."""
    accepted_ts = F.when(F.col("verdict") == ACCEPTED, F.col("poll_ts"))
    landed_polls = scan(
        polls,
        SHEET_KEY,
        ["landed_ts", "poll_ts"],
        newest_landed=max_before(accepted_ts),
    )
    is_in_order = F.coalesce(F.col("poll_ts") > F.col("newest_landed"), F.lit(True))
    return (
        mark_newer(landed_polls, stored)
        .withColumn("route", _route(F.col("newer") & is_in_order))
        .drop("newer", "newest_landed")
    )


def _route(is_latest: Column) -> Column:
    return (
        F.when(F.col("verdict") != ACCEPTED, REJECTED)
        .when(is_latest, APPLIED)
        .otherwise(HISTORY_ONLY)
    )
