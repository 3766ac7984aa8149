"""Data quality checks on stored tables and audits of published posts."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.reports import consistency, posts
from tallywatch.schemas import (
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
    HOME_HISTORY,
    HOME_SNAPSHOT,
    LEDGER,
    SEND_LOG,
    SHEETS,
)
from tallywatch.sources.tables import read_table, read_tables


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and null count values, since plain files don't enforce constraints."""
    tables = read_tables(
        spark, data_dir, DAILY_SNAPSHOT, DAILY_HISTORY, LEDGER, HOME_SNAPSHOT
    )
    return consistency.find_constraint_violations(*tables)


def home_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics in the home history that contradict each other."""
    return consistency.find_inconsistent_metrics(
        read_table(spark, data_dir, HOME_HISTORY)
    )


def tab_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each territory's cases on the home tab with the total reported in its alerts."""
    return consistency.compare_tabs(
        *read_tables(spark, data_dir, DAILY_SNAPSHOT, HOME_SNAPSHOT)
    )


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each territory's historical counts, which are likely typos."""
    return consistency.find_outliers(read_table(spark, data_dir, DAILY_HISTORY))


def burst_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ledger poll was suppressed as a burst, and the territories affected."""
    return posts.summarize_recorded_polls(read_table(spark, data_dir, LEDGER))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that violate the alert rule, such as duplicates and manual posts."""
    return posts.find_invalid_posts(read_table(spark, data_dir, LEDGER))


def unannounced_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases never announced because of a burst, the revision window or a late correction."""
    return posts.find_unannounced_cases(
        *read_tables(spark, data_dir, DAILY_SNAPSHOT, LEDGER)
    )


def retracted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that need a correction because the sheet later lowered or removed the count."""
    return posts.find_retractions(*read_tables(spark, data_dir, LEDGER, DAILY_SNAPSHOT))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery status per post and channel, with the reason if undelivered."""
    return posts.get_delivery_statuses(
        *read_tables(spark, data_dir, LEDGER, SEND_LOG, SHEETS)
    )


def posts_with_home_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its territory's home metrics as of the post's timestamp."""
    return posts.join_home_metrics_as_of(
        *read_tables(spark, data_dir, LEDGER, HOME_HISTORY)
    )
