"""Change detection for alerts: find counts that are new or recently raised relative to past posts.

A *cell* is keyed by sheet, date and exact territory. A count is a change if it is positive, is
dated the UTC day of its poll, and either its cell has no posted value, or it exceeds the cell's
high-water mark while the latest post is within the revision window. The window is not a cooldown:
once it expires without a post, the cell produces no further alerts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.clock import to_micros, micros_between, utc_date
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import CELL_KEY, DAILY_HISTORY_KEY, DECIMAL_TYPE
from tallywatch.settings import REVISION_WINDOW

CHANGE_REASONS = ("new", "raised")

CELL_POLL_KEY = (*CELL_KEY, "poll_ts")


def get_high_water_marks(ledger: DataFrame) -> DataFrame:
    """Return each cell's max ``posted_value`` and ``posted_ts``, possibly from different posts."""
    return ledger.groupBy(*CELL_KEY).agg(
        F.max("rec_value").alias("posted_value"),
        F.max("ts").alias("posted_ts"),
        F.count("*").alias("n_posts"),
    )


def get_high_water_marks_for_polls(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return :func:`get_high_water_marks` for the dates that ``polls`` can still alert on.

    The filter on the earliest poll date is pushed down to the ledger scan, so old posts aren't read.
    """
    min_poll_date = polls.select(utc_date(F.min("poll_ts"))).scalar()
    return get_high_water_marks(ledger.where(F.col("rec_dt") >= min_poll_date)).drop(
        "n_posts"
    )


def explain_snapshot(
    snapshot: DataFrame, ledger: DataFrame, window: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Return today's rows with their high-water mark and the ``reason`` each is or isn't a change."""
    value = F.col("rec_value")
    posted_value = F.col("posted_value")
    reason = (
        F.when(value.isNull() | (value <= 0), "not_positive")
        .when(posted_value.isNull(), "new")
        .when(value == posted_value, "unchanged")
        .when(value < posted_value, "lowered")
        .when(micros_between("posted_ts", "poll_ts") < to_micros(window), "raised")
        .otherwise("raised_too_late")
    )
    today_df = snapshot.where(F.col("rec_dt") == utc_date("poll_ts"))
    return skew_aware_join(
        today_df, get_high_water_marks_for_polls(snapshot, ledger), CELL_KEY
    ).select(*snapshot.columns, "posted_value", "posted_ts", reason.alias("reason"))


def detect_snapshot_changes(
    snapshot: DataFrame, ledger: DataFrame, window: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Return the snapshot rows that qualify as changes. Duplicate rows are preserved."""
    explained = explain_snapshot(snapshot.where(F.col("rec_value") > 0), ledger, window)
    return explained.where(F.col("reason").isin(*CHANGE_REASONS)).drop("reason")


def find_increases(
    cases: DataFrame, high_water_marks: DataFrame | None = None
) -> DataFrame:
    """Return the ``cases`` across polls that exceed all their cell's earlier polled or posted values.

    ``previous_value`` is the prior maximum. ``longest_wait`` is the longest gap so far, in
    microseconds, between the cell's consecutive increases. Rows from the same poll aren't compared.

    Only the first occurrence of a value can be an increase, so repeats across polls and duplicate
    rows are deduplicated before the shuffle. Each window partition then has one row per edit to
    the cell in a single day's polls.
    """
    first_seen = cases.groupBy(*DAILY_HISTORY_KEY, "row_idx", "col_idx").agg(
        F.min("poll_ts").alias("poll_ts")
    )
    if high_water_marks is None:
        candidates = first_seen.withColumns(
            {
                "posted_value": F.lit(None).cast(DECIMAL_TYPE),
                "posted_ts": F.lit(None).cast("timestamp"),
            }
        )
    else:
        candidates = first_seen.join(high_water_marks, list(CELL_KEY), "left")

    cell_window = Window.partitionBy(*CELL_KEY).orderBy("poll_micros")
    previous_polls_window = cell_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_max = F.max("rec_value").over(previous_polls_window)
    last_post_ts = F.greatest("posted_ts", F.max("poll_ts").over(previous_polls_window))
    gap_micros = F.when(
        F.col("previous_value").isNotNull(), micros_between(last_post_ts, "poll_ts")
    )
    return (
        candidates.dropna(subset=list(CELL_POLL_KEY))
        .withColumn("poll_micros", F.unix_micros("poll_ts"))
        .withColumn("previous_value", F.greatest("posted_value", previous_max))
        .where(_exceeds_previous("rec_value"))
        .withColumn("wait", gap_micros)
        .withColumn("longest_wait", F.max("wait").over(cell_window))
        .select(
            *CELL_POLL_KEY,
            "rec_value",
            "row_idx",
            "col_idx",
            "previous_value",
            "longest_wait"
        )
    )


def get_poll_peaks(cases: DataFrame) -> DataFrame:
    """Return the maximum value per cell and poll as ``peak``, since a territory may appear twice."""
    return cases.groupBy(*CELL_POLL_KEY).agg(F.max("rec_value").alias("peak"))


def filter_above_previous(cases: DataFrame, selected_polls: DataFrame) -> DataFrame:
    """Return the cases in each cell's selected polls that exceed that poll's ``previous_value``."""
    return skew_aware_join(cases, selected_polls, CELL_POLL_KEY, "inner").where(
        _exceeds_previous("rec_value")
    )


def is_within_revision_window(window: timedelta) -> Column:
    """Return a predicate for the :func:`find_increases` rows posted under this revision window."""
    return F.col("longest_wait").isNull() | (F.col("longest_wait") < to_micros(window))


def replay_polls(
    cases: DataFrame,
    high_water_marks: DataFrame | None = None,
    window: timedelta = REVISION_WINDOW,
) -> DataFrame:
    """Return the changes for any number of polls as if they were processed sequentially.

    Each poll depends on earlier polls' changes, but no loop is needed: a cell never posts again
    once its window expires, so its posts are exactly the increases before its first late one.
    """
    return (
        find_increases(cases, high_water_marks)
        .where(is_within_revision_window(window))
        .drop("longest_wait")
    )


def _exceeds_previous(value_col: str) -> Column:
    previous = F.col("previous_value")
    return previous.isNull() | (F.col(value_col) > previous)
