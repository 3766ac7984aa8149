"""Build alerts from changes by suppressing bursts and joining in territory totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import whole
from tallywatch.operators.daily import DailyPolls
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import POLL_KEY, SERIES_KEY
from tallywatch.settings import MAX_CHANGES

ALERT_COLUMNS = (*POLL_KEY, "day", "territory", "value", "total")


def suppress_bursts(
    changes: DataFrame,
    max_changes: int = MAX_CHANGES,
    poll_key: Sequence[str] = POLL_KEY,
) -> DataFrame:
    """Flag all changes in a poll as ``suppressed`` if the poll has more than ``max_changes``.

    ``n_changes`` is the change count for suppressed polls, and null otherwise.
    """
    bursts = (
        changes.groupBy(*poll_key)
        .agg(F.count("*").alias("n_changes"))
        .where(F.col("n_changes") > max_changes)
    )
    return skew_aware_join(changes, bursts, poll_key).withColumn(
        "suppressed", F.col("n_changes").isNotNull()
    )


def territory_totals(snapshot: DataFrame) -> DataFrame:
    """Return each territory's total across all dates, and its first and last dates with cases."""
    date_with_cases = F.when(F.col("rec_value") > 0, F.col("rec_dt"))
    total = F.try_sum("rec_value")
    return snapshot.groupBy(*SERIES_KEY).agg(
        total.alias("total"),
        whole(total).alias("announced_total"),
        F.min(date_with_cases).alias("first_case_dt"),
        F.max(date_with_cases).alias("last_case_dt"),
    )


def build_snapshot_alerts(flagged_changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Build alerts from a snapshot's unsuppressed changes, with totals from that snapshot."""
    totals = territory_totals(snapshot).select(*SERIES_KEY, "total")
    return _as_alerts(
        skew_aware_join(flagged_changes.where(~F.col("suppressed")), totals, SERIES_KEY)
    )


def build_poll_alerts(flagged_changes: DataFrame, polls: DailyPolls) -> DataFrame:
    """Build alerts from unsuppressed changes across polls, each with the total as of its poll."""
    unsuppressed = flagged_changes.where(~F.col("suppressed"))
    return _as_alerts(
        unsuppressed.join(
            polls.totals(unsuppressed), [*POLL_KEY, "rec_territory"], "left"
        )
    )


def _as_alerts(changes: DataFrame) -> DataFrame:
    """Format changes as alerts with whole numbers. ``value`` is the day's count, not the delta."""
    return changes.withColumnsRenamed(
        {"rec_dt": "day", "rec_territory": "territory"}
    ).withColumns({"value": whole(F.col("rec_value")), "total": whole(F.col("total"))})
