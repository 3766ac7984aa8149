"""Approximate and model-based queries."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.models.curves import cluster_curves
from tallywatch.models.forecast import forecast_yesterday
from tallywatch.models.nowcast import nowcast_latest
from tallywatch.models.retraction import score_recent_posts
from tallywatch.queries.cleaning import read_daily_polls
from tallywatch.reports import sketches
from tallywatch.schemas import DAILY_HISTORY, DAILY_SNAPSHOT, HISTORY_SUMMARY, LEDGER
from tallywatch.sources.store import Store
from tallywatch.sources.tables import read_table, read_tables


def approx_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the polls' daily and cumulative distinct counts for history capacity planning."""
    return sketches.estimate_history_growth(read_daily_polls(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate count quantiles per date to help choose thresholds."""
    return sketches.estimate_count_quantiles(read_table(spark, data_dir, DAILY_HISTORY))


def frequent_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently posted territories across all monitors, with approximate counts."""
    return sketches.find_frequent_territories(read_table(spark, data_dir, LEDGER))


def history_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the history and use it to identify new snapshot values."""
    snapshot, history = read_tables(spark, data_dir, DAILY_SNAPSHOT, DAILY_HISTORY)
    with Store.scratch(spark).run() as run:
        bloom_filter = run.replace(
            HISTORY_SUMMARY, sketches.build_history_bloom_filter(history)
        )
    return sketches.maybe_seen(snapshot, bloom_filter)


def forecast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's last completed day with a forecast from the preceding week."""
    return forecast_yesterday(read_table(spark, data_dir, DAILY_SNAPSHOT))


def nowcast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual values of same-day counts two days after reporting."""
    return nowcast_latest(read_table(spark, data_dir, DAILY_HISTORY))


def retraction_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent post's predicted probability of a downward revision and the outcome."""
    return score_recent_posts(*read_tables(spark, data_dir, LEDGER, DAILY_SNAPSHOT))


def curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster territories into four groups, falling to rising, by their latest two-week curve."""
    return cluster_curves(read_table(spark, data_dir, DAILY_SNAPSHOT))
