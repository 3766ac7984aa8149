"""Read-only queries that compute changes, alerts and messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators import alerts, changes, messages
from tallywatch.operators.cooldown import replay_with_cooldown
from tallywatch.operators.daily import DailyPolls, inspect_polls
from tallywatch.operators.routing import APPLIED, get_latest_polls, route_in_poll_order
from tallywatch.queries.cleaning import read_daily_polls
from tallywatch.reports import posts
from tallywatch.schemas import (
    COUNTRY_ALIASES,
    DAILY_GRID,
    DAILY_SNAPSHOT,
    LEDGER,
    SHEETS,
)
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_table, read_tables


def ledger_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger state the next poll needs: each cell's high-water mark and latest post."""
    return changes.get_high_water_marks(read_table(spark, data_dir, LEDGER))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's new or recently increased counts from the stored snapshot."""
    return changes.detect_snapshot_changes(
        *read_tables(spark, data_dir, DAILY_SNAPSHOT, LEDGER)
    )


def change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each of today's counts in the stored snapshot does or doesn't raise an alert."""
    return posts.explain_alerts(*read_tables(spark, data_dir, DAILY_SNAPSHOT, LEDGER))


def territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's snapshot total and its first and latest dates with cases."""
    return alerts.territory_totals(read_table(spark, data_dir, DAILY_SNAPSHOT))


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the snapshot's changes after burst suppression, with territory totals."""
    burst_checked = alerts.suppress_bursts(detect_changes(spark, data_dir))
    snapshot = read_table(spark, data_dir, DAILY_SNAPSHOT)
    return alerts.build_snapshot_alerts(burst_checked, snapshot).select(
        *alerts.ALERT_COLUMNS
    )


def render_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each current alert as a message with flag, hashtag, counts, header and footer."""
    aliases, sheets = read_tables(spark, data_dir, COUNTRY_ALIASES, SHEETS)
    rendered = messages.with_status_message(
        current_alerts(spark, data_dir), aliases, sheets
    )
    return rendered.select(*alerts.ALERT_COLUMNS, "status")


def length_trim(
    spark: SparkSession,
    data_dir: str,
    template: str = "{value} new cases in {territory}.",
) -> DataFrame:
    """Format each post from a template, dropping the optional tag if the message is too long."""
    return messages.format_posts(
        *read_tables(spark, data_dir, LEDGER, SHEETS), template
    )


def poll_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived polls from the stored state and return alerts with totals as of each poll."""
    grid = read_table(spark, data_dir, DAILY_GRID)
    stored_polls = get_latest_polls(read_table(spark, data_dir, DAILY_SNAPSHOT))
    routed = route_in_poll_order(inspect_polls(grid), stored_polls)
    new_polls = materialize(routed.where(F.col("route") == APPLIED))
    applied = DailyPolls.of(grid, polls=new_polls).condensed()
    high_water_marks = changes.get_high_water_marks_for_polls(
        applied.polls, read_table(spark, data_dir, LEDGER)
    )
    burst_checked = alerts.suppress_bursts(
        materialize(changes.replay_polls(applied.sighted_cases(), high_water_marks))
    )
    return alerts.build_poll_alerts(burst_checked, applied).select(
        *alerts.ALERT_COLUMNS
    )


def rule_backtest(
    spark: SparkSession,
    data_dir: str,
    windows_minutes: Sequence[int] = (30, 60, 120, 1440),
    limits: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Backtest alternative revision windows and burst limits on the archived polls."""
    return posts.backtest(
        read_daily_polls(spark, data_dir).sighted_cases(), windows_minutes, limits
    )


def cooldown_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived polls using the revision window as a cooldown and return the posts."""
    return replay_with_cooldown(read_daily_polls(spark, data_dir).cases()).select(
        "sheet_id", F.col("poll_ts").alias("ts"), "rec_dt", "rec_territory", "rec_value"
    )
