"""Batch jobs that write tables, each run once on a new store seeded from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.plans import daily, exports, home, startup, upkeep
from tallywatch.plans.dispatch import DRY_RUN_SENDERS, dispatch
from tallywatch.plans.monitor import Monitor
from tallywatch.plans.snapshots import DAILY, HOME
from tallywatch.queries.cleaning import read_daily_polls
from tallywatch.schemas import (
    DAILY_GRID,
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
    DAILY_HISTORY_KEY,
    DISPATCH_LOG,
    FREE_FORM_GRID,
    HOME_GRID,
    HOME_HISTORY,
    LEDGER,
    LEDGER_ARCHIVE,
    MEASURES,
    PAYLOADS,
    POLL_KEY,
    RECORDED_POLL_KEY,
)
from tallywatch.settings import LENIENT
from tallywatch.sources.scratch import new_scratch_path
from tallywatch.sources.store import Store
from tallywatch.sources.tables import empty_table, read_table, read_tables

FACT_COLUMNS = ("rec_dt", "rec_territory", "rec_value")
MESSAGE_COLUMNS = (*POLL_KEY, "day", "territory", "channel", "enabled", "status")


def create_seeded_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded from the state tables in ``data_dir``."""
    return startup.create_tables(Store.scratch(spark), data_dir)


def monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor end to end on all archived polls of both tabs and return its outbox."""
    monitor = Monitor.start(Store.scratch(spark), data_dir)
    monitor.apply_grids(
        read_table(spark, data_dir, DAILY_GRID), read_table(spark, data_dir, HOME_GRID)
    )
    return monitor.outbox().select(*MESSAGE_COLUMNS)


def monitor_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor end to end on the raw payloads and return its outbox."""
    monitor = Monitor.start(Store.scratch(spark), data_dir)
    monitor.apply_payloads(read_table(spark, data_dir, PAYLOADS))
    return monitor.outbox().select(*MESSAGE_COLUMNS)


def monitor_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on free-form sheets, inferring dates and matching countries within names."""
    monitor = Monitor.start(Store.scratch(spark), data_dir, LENIENT)
    monitor.apply_grids(*read_tables(spark, data_dir, FREE_FORM_GRID, HOME_GRID))
    return monitor.outbox().select(*MESSAGE_COLUMNS)


def dispatch_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all daily polls, dispatch the outbox as a dry run and return the dispatch log."""
    monitor = Monitor.start(Store.scratch(spark), data_dir)
    monitor.apply_grids(
        read_table(spark, data_dir, DAILY_GRID), empty_table(spark, HOME_GRID)
    )
    dispatch(monitor.store, DRY_RUN_SENDERS)
    return monitor.store.read(DISPATCH_LOG).drop("post_id", "receipt", "error")


def outbox_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored snapshot's messages to each channel's outbox, with JSON payloads."""
    monitor = Monitor.start(Store.scratch(spark), data_dir)
    monitor.announce_snapshot()
    return monitor.outbox().select(*MESSAGE_COLUMNS, "media", "payload")


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state tables into a store twice, simulating a restart, and summarize the result."""
    store = Store.scratch(spark)
    state = startup.read_state(spark, data_dir)
    startup.load_tables(store, state)
    return startup.summarize_state_tables(startup.load_tables(store, state))


def process_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the home job and return the outcome of each poll."""
    return home.run_home_job(
        create_seeded_store(spark, data_dir), read_table(spark, data_dir, HOME_GRID)
    )


def process_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return all recorded changes, including suppressed ones."""
    grid = read_table(spark, data_dir, DAILY_GRID)
    changes = daily.run_daily_job(create_seeded_store(spark, data_dir), grid)
    return changes.select(*POLL_KEY, *FACT_COLUMNS, "suppressed")


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily snapshot after replacing each sheet's rows with its latest accepted poll."""
    store = create_seeded_store(spark, data_dir)
    daily.refresh_snapshot(store, read_table(spark, data_dir, DAILY_GRID))
    return DAILY.read(store)


def home_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home snapshot after replacing each sheet's rows with its latest poll."""
    store = create_seeded_store(spark, data_dir)
    with store.run() as run:
        home.replace_snapshot(run, _read_home_polls(spark, data_dir))
    return HOME.read(store)


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the daily history and return it with new rows flagged as ``added``."""
    with create_seeded_store(spark, data_dir).run() as run:
        added = daily.extend_history(run, read_daily_polls(spark, data_dir))
    return _union_with_added_flag(run.stored(DAILY_HISTORY), added).select(
        *RECORDED_POLL_KEY, *FACT_COLUMNS, "added"
    )


def home_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the home history and return it with new rows flagged as ``added``."""
    with create_seeded_store(spark, data_dir).run() as run:
        added = home.extend_history(run, _read_home_polls(spark, data_dir))
    merged = _union_with_added_flag(run.stored(HOME_HISTORY), added)
    return merged.select(*RECORDED_POLL_KEY, "rec_territory", *MEASURES, "added")


def replay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from scratch by replaying the archived polls."""
    posts = daily.rebuild_ledger(
        Store.scratch(spark), read_daily_polls(spark, data_dir)
    )
    return posts.select(*RECORDED_POLL_KEY, *FACT_COLUMNS, "previous_value")


def resume_stopped_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover polls interrupted after the snapshot write and return the appended rows."""
    added = upkeep.recover_interrupted_polls(create_seeded_store(spark, data_dir))
    return added.select("target", *RECORDED_POLL_KEY, *FACT_COLUMNS)


def archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired posts and return every post with its ``place`` (archive or live)."""
    store = create_seeded_store(spark, data_dir)
    upkeep.archive_old_posts(store)
    archived, live = (
        store.read(table).select(
            "id", F.lit(location).alias("place"), "ts", *DAILY_HISTORY_KEY
        )
        for location, table in (("archive", LEDGER_ARCHIVE), ("live", LEDGER))
    )
    return archived.union(live)


def sort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily snapshot sorted by date and territory, with each row's position."""
    snapshot = read_table(spark, data_dir, DAILY_SNAPSHOT)
    return exports.export_sorted(snapshot, new_scratch_path(spark, "sorted"))


def daily_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily snapshot as CSV, pivoted to a row per territory and a column per date."""
    matrix = exports.pivot_to_matrix(read_table(spark, data_dir, DAILY_SNAPSHOT))
    exports.write_matrix_csv(matrix, new_scratch_path(spark, "matrix"))
    return matrix


def _read_home_polls(spark: SparkSession, data_dir: str) -> home.HomePolls:
    return home.HomePolls.of(read_table(spark, data_dir, HOME_GRID))


def _union_with_added_flag(stored: DataFrame, added: DataFrame) -> DataFrame:
    return stored.withColumn("added", F.lit(False)).union(
        added.withColumn("added", F.lit(True))
    )
