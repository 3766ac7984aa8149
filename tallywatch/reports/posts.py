"""Alert audit reports: sent and missed alerts, and ledger validation against the alert rule."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import zero_if_null
from tallywatch.functions.clock import to_micros, micros_between, utc_date
from tallywatch.operators.alerts import suppress_bursts
from tallywatch.operators.changes import (
    CHANGE_REASONS,
    explain_snapshot,
    find_increases,
    is_within_revision_window,
)
from tallywatch.operators.messages import CHANNEL_SWITCHES, is_enabled
from tallywatch.operators.series import get_current_values, filter_completed_days
from tallywatch.operators.skew import skew_aware_join, max_before, previous, scan
from tallywatch.schemas import (
    CELL_KEY,
    DAILY_HISTORY_KEY,
    POLL_KEY,
    RECORDED_POLL_KEY,
    SERIES_KEY,
    SHEET_KEY,
)
from tallywatch.settings import MAX_CHANGES, REVISION_WINDOW


def summarize_recorded_polls(
    ledger: DataFrame, max_changes: int = MAX_CHANGES
) -> DataFrame:
    """Return each ledger poll with its burst suppression flag and any ``withheld`` territories."""
    n_changes = F.col("n_changes")
    is_suppressed = n_changes > max_changes
    return (
        ledger.groupBy(*RECORDED_POLL_KEY)
        .agg(
            F.count("*").alias("n_changes"),
            F.collect_set("rec_territory").alias("names"),
        )
        .select(
            *RECORDED_POLL_KEY,
            n_changes,
            is_suppressed.alias("suppressed"),
            F.when(is_suppressed, 0).otherwise(n_changes).alias("n_alerts"),
            F.when(is_suppressed, F.sort_array("names"))
            .otherwise(F.array())
            .alias("withheld"),
        )
    )


def explain_alerts(
    snapshot: DataFrame,
    ledger: DataFrame,
    window: timedelta = REVISION_WINDOW,
    max_changes: int = MAX_CHANGES,
) -> DataFrame:
    """Return today's snapshot rows with their change detection ``reason`` and ``alerted`` flag."""
    explained = explain_snapshot(snapshot, ledger, window)
    is_change = F.col("reason").isin(*CHANGE_REASONS)
    change_counts = explained.groupBy(*POLL_KEY).agg(
        F.count_if(is_change).alias("n_changes")
    )
    return skew_aware_join(explained, change_counts, POLL_KEY).select(
        *snapshot.columns,
        "posted_value",
        "reason",
        (is_change & (F.col("n_changes") <= max_changes)).alias("alerted"),
    )


def find_unannounced_cases(
    snapshot: DataFrame, ledger: DataFrame, max_changes: int = MAX_CHANGES
) -> DataFrame:
    """Return completed days whose current count exceeds the highest announced, with the ``cause``.

    Days before a sheet's first post are excluded because the sheet was not yet monitored.
    """
    announced_value = F.when(
        ~F.col("suppressed") & (F.col("rec_value") > 0), F.col("rec_value")
    )
    ledger_max_values = (
        suppress_bursts(ledger, max_changes, RECORDED_POLL_KEY)
        .groupBy(*CELL_KEY)
        .agg(
            F.max("rec_value").alias("posted_value"),
            F.max(announced_value).alias("announced_value"),
        )
    )
    first_post_dates = ledger.groupBy("sheet_id").agg(
        utc_date(F.min("ts")).alias("watched_from")
    )
    current_value = F.col("current_value")
    posted_value = F.col("posted_value")
    cells = get_current_values(filter_completed_days(snapshot)).join(
        ledger_max_values, list(CELL_KEY), "left"
    )
    return (
        skew_aware_join(
            cells.withColumn("announced_value", zero_if_null("announced_value")),
            first_post_dates,
            SHEET_KEY,
        )
        .where(
            (F.col("rec_dt") >= F.col("watched_from"))
            & (current_value > F.col("announced_value"))
        )
        .select(
            *CELL_KEY,
            current_value,
            "announced_value",
            (current_value - F.col("announced_value")).alias("missed"),
            F.when(posted_value.isNull(), "never_posted")
            .when(posted_value >= current_value, "withheld")
            .otherwise("rose_later")
            .alias("cause"),
        )
    )


def find_invalid_posts(
    ledger: DataFrame, window: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Return posts that violate the alert rule, with the first failed check as ``fault``."""
    value = F.col("rec_value")
    previous_value = F.col("previous_value")
    max_values_by_ts = ledger.groupBy(*CELL_KEY, "ts").agg(F.max(value).alias("peak"))
    previous_posts = scan(
        max_values_by_ts,
        CELL_KEY,
        ["ts"],
        previous_value=max_before(F.col("peak")),
        previous_ts=previous(F.col("ts")),
    ).where(previous_value.isNotNull())
    dedup_key = (*DAILY_HISTORY_KEY, "ts")
    duplicates = (
        ledger.groupBy(*dedup_key)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    violation = (
        F.when(value.isNull() | (value <= 0), "not_positive")
        .when(F.col("rec_dt") != utc_date("ts"), "wrong_day")
        .when(F.col("id") > F.col("first_id"), "repeat")
        .when(value <= previous_value, "not_higher")
        .when(micros_between("previous_ts", "ts") >= to_micros(window), "too_late")
    )
    return (
        skew_aware_join(
            skew_aware_join(ledger, previous_posts, (*CELL_KEY, "ts")),
            duplicates,
            dedup_key,
        )
        .select(
            F.col("id").alias("post_id"),
            *RECORDED_POLL_KEY,
            "rec_dt",
            "rec_territory",
            value,
            previous_value,
            violation.alias("fault"),
        )
        .where(F.col("fault").isNotNull())
    )


def find_retractions(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return posted counts that were later ``lowered`` or ``removed`` in the source sheet.

    Sheets without a snapshot are excluded because their current values are unknown.
    """
    posted_value = F.col("posted_value")
    current_value = zero_if_null("current_value")
    overstated = (
        skew_aware_join(ledger, get_current_values(snapshot), CELL_KEY)
        .where(F.col("rec_value") > current_value)
        .groupBy(*CELL_KEY, "current_value")
        .agg(
            F.max("rec_value").alias("posted_value"),
            F.min("ts").alias("first_wrong_ts"),
        )
        .where(posted_value > 0)
    )
    return skew_aware_join(
        overstated, snapshot.select("sheet_id").distinct(), SHEET_KEY, "semi"
    ).select(
        *CELL_KEY,
        F.when(F.col("current_value").isNull(), "removed")
        .otherwise("lowered")
        .alias("kind"),
        posted_value,
        "current_value",
        F.try_subtract(posted_value, current_value).alias("excess"),
        "first_wrong_ts",
    )


def get_delivery_statuses(
    ledger: DataFrame,
    send_log: DataFrame,
    sheets: DataFrame,
    max_changes: int = MAX_CHANGES,
) -> DataFrame:
    """Return the delivery state for each post and channel.

    In order of precedence, the states are ``sent``, ``failed``, ``withheld``, ``off`` and ``lost``.
    """
    attempts = send_log.groupBy("post_id", "channel").agg(
        F.count_distinct("send_id").alias("n_attempts"),
        F.min(F.when(F.col("outcome") == "sent", F.col("sent_ts"))).alias(
            "first_sent_ts"
        ),
    )
    channels = [
        F.struct(F.lit(channel).alias("channel"), is_enabled(channel).alias("enabled"))
        for channel in CHANNEL_SWITCHES
    ]
    expected_deliveries = skew_aware_join(
        suppress_bursts(ledger, max_changes, RECORDED_POLL_KEY), sheets, SHEET_KEY
    ).select(
        F.col("id").alias("post_id"),
        "sheet_id",
        "suppressed",
        F.inline(F.array(*channels)),
    )
    state = (
        F.when(F.col("first_sent_ts").isNotNull(), "sent")
        .when(F.col("n_attempts").isNotNull(), "failed")
        .when(F.col("suppressed"), "withheld")
        .when(~F.col("enabled"), "off")
        .otherwise("lost")
    )
    return expected_deliveries.join(attempts, ["post_id", "channel"], "left").select(
        "post_id",
        "channel",
        "sheet_id",
        state.alias("state"),
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        "first_sent_ts",
    )


def join_home_metrics_as_of(ledger: DataFrame, home_history: DataFrame) -> DataFrame:
    """Join each post to its territory's latest home metrics as of the post timestamp, if any.

    Posts and metrics are unioned into one timeline per territory to avoid a range join.
    """
    metrics = F.struct(F.col("ts").alias("home_ts"), "id", "cases", "deaths", "active")
    join_key = (*SERIES_KEY, "ts")
    timeline = (
        home_history.select(*join_key, metrics.alias("figures"))
        .unionByName(
            ledger.select(*join_key, F.lit(True).alias("posted")),
            allowMissingColumns=True,
        )
        .groupBy(*join_key)
        .agg(F.max("figures").alias("figures"), F.max("posted").alias("posted"))
    )
    as_of_metrics = (
        scan(timeline, SERIES_KEY, ["ts"], earlier=max_before(F.col("figures")))
        .where("posted")
        .select(*join_key, F.coalesce("figures", "earlier").alias("home"))
    )
    return skew_aware_join(ledger, as_of_metrics, join_key).select(
        F.col("id").alias("post_id"),
        *RECORDED_POLL_KEY,
        "rec_territory",
        "home.home_ts",
        "home.cases",
        "home.deaths",
        "home.active",
    )


def backtest(
    cases: DataFrame, windows_minutes: Sequence[int], burst_limits: Sequence[int]
) -> DataFrame:
    """Simulate post, suppressed poll and alert counts for each revision window and burst limit.

    A cell's increases don't depend on the window, so all combinations are evaluated in one pass.
    """
    post_counts = {
        f"posts_{minutes}": F.count_if(
            is_within_revision_window(timedelta(minutes=minutes))
        )
        for minutes in windows_minutes
    }

    def build_outcome(minutes: int, limit: int) -> Column:
        n_posts = F.col(f"posts_{minutes}")
        return F.struct(
            F.lit(minutes).alias("window_minutes"),
            F.lit(limit).alias("max_changes"),
            F.coalesce(F.sum(n_posts), F.lit(0)).alias("n_posts"),
            F.count_if(n_posts > limit).alias("n_suppressed_polls"),
            F.coalesce(F.sum(F.when(n_posts <= limit, n_posts)), F.lit(0)).alias(
                "n_alerts"
            ),
        )

    outcomes = [
        build_outcome(minutes, limit)
        for minutes in windows_minutes
        for limit in burst_limits
    ]
    return (
        find_increases(cases)
        .groupBy(*POLL_KEY)
        .agg(*[count.alias(name) for name, count in post_counts.items()])
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
