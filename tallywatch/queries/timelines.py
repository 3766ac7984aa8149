"""Queries for revision history and epidemic trends."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.reports import revisions, trends
from tallywatch.schemas import (
    DAILY_GRID,
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
    HOME_GRID,
    HOME_HISTORY,
    LEDGER,
)
from tallywatch.sources.tables import read_table, read_tables


def poll_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full daily polls into a change feed of added, removed and revised counts."""
    return revisions.build_change_feed(read_table(spark, data_dir, DAILY_GRID))


def home_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity intervals for each set of home metrics, which the history doesn't record."""
    return revisions.build_validity_intervals(read_table(spark, data_dir, HOME_GRID))


def day_end_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts as published at the end of each day, alongside their current values."""
    return revisions.get_end_of_day_counts(read_table(spark, data_dir, DAILY_GRID))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number and size of revisions to each daily count."""
    return revisions.summarize_revisions(read_table(spark, data_dir, DAILY_HISTORY))


def reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases added and removed per date and delay in days. Late revisions never alert."""
    return revisions.revisions_by_delay(read_table(spark, data_dir, DAILY_HISTORY))


def territory_timeline(
    spark: SparkSession, data_dir: str, territory: str = "Velmorath"
) -> DataFrame:
    """Return history, ledger and snapshot records for an exact territory name across all sheets."""
    tables = read_tables(spark, data_dir, DAILY_HISTORY, LEDGER, DAILY_SNAPSHOT)
    return revisions.build_timeline(*tables, territory)


def running_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's daily counts, running total and seven-day rolling sums."""
    return trends.compute_running_totals(read_table(spark, data_dir, DAILY_SNAPSHOT))


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly cases per territory, with subtotals per week and per sheet."""
    return trends.compute_weekly_totals(read_table(spark, data_dir, DAILY_SNAPSHOT))


def top_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten territories by new cases for each sheet and date."""
    return trends.get_daily_top_territories(read_table(spark, data_dir, DAILY_SNAPSHOT))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each territory's exponential growth rate over the last two weeks."""
    return trends.fit_exponential_growth(read_table(spark, data_dir, DAILY_SNAPSHOT))


def home_day_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily new cases, deaths, recoveries and tests from the home tab's running totals."""
    return trends.compute_daily_deltas(read_table(spark, data_dir, HOME_HISTORY))
