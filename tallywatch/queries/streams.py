"""Streaming jobs, each run until it has processed all available input in ``data_dir``.

A poll may span several input files, and files may be in any order. Streams that need complete or
ordered polls therefore read all available files in one micro-batch; the others use bounded
micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.plans.snapshots import HOME_BY_LINE
from tallywatch.queries.jobs import FACT_COLUMNS, MESSAGE_COLUMNS, create_seeded_store
from tallywatch.schemas import (
    DAILY_GRID,
    DAILY_HISTORY,
    DAILY_HISTORY_KEY,
    FETCH_HEALTH,
    FETCH_LOG,
    HOME_GRID,
    HOME_HISTORY,
    HOME_HISTORY_KEY,
    LEDGER,
    OUTBOX,
    PAYLOAD_RECEIPTS,
    PAYLOADS,
    POLL_ROUTES,
    RECORDED_POLL_KEY,
    SEND_LOG,
    Table,
)
from tallywatch.sources import files
from tallywatch.sources.store import Store
from tallywatch.sources.tables import stream_table, table_path
from tallywatch.streaming import deliveries, fetches, ledger, monitor, threads
from tallywatch.streaming.runner import CATCH_UP

FILES_PER_BATCH = 1_000
INPUT_BYTES_PER_STATE_PARTITION = 64 * 2**20


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both grids through the full monitor and return its outbox."""
    store = Store.scratch(spark)
    monitor.start_monitor(store, data_dir, interval=CATCH_UP).awaitTermination()
    return store.read(OUTBOX).select(*MESSAGE_COLUMNS)


def stream_monitor_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw payloads through the full monitor and return its outbox."""
    store = Store.scratch(spark)
    payloads = stream_table(spark, data_dir, PAYLOADS)
    monitor.start_payload_monitor(
        payloads, store, data_dir, interval=CATCH_UP
    ).awaitTermination()
    return store.read(OUTBOX).select(*MESSAGE_COLUMNS)


def stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw payloads into grid rows or failed payloads and return a receipt for each."""
    store = Store.scratch(spark)
    payloads = _stream_in_batches(spark, data_dir, PAYLOADS)
    monitor.start_ingest(payloads, store, interval=CATCH_UP).awaitTermination()
    return store.read(PAYLOAD_RECEIPTS)


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily polls into the daily history and return the appended rows."""
    store = create_seeded_store(spark, data_dir)
    grid = stream_table(spark, data_dir, DAILY_GRID)
    initial_index = store.index()
    monitor.start_daily_history(grid, store, interval=CATCH_UP).awaitTermination()
    return store.written_since(initial_index, DAILY_HISTORY).select(
        *DAILY_HISTORY_KEY, "ts"
    )


def stream_home_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream home grid rows into the home history and return the appended rows."""
    store = create_seeded_store(spark, data_dir)
    grid = _stream_in_batches(spark, data_dir, HOME_GRID)
    initial_index = store.index()
    monitor.start_home_history(grid, store, interval=CATCH_UP).awaitTermination()
    return store.written_since(initial_index, HOME_HISTORY).select(
        *HOME_HISTORY_KEY, "ts"
    )


def stream_home_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rows of each sheet's latest home poll from a possibly out-of-order stream."""
    store = Store.scratch(spark)
    grid = stream_table(spark, data_dir, HOME_GRID)
    monitor.start_home_lines(grid, store, interval=CATCH_UP).awaitTermination()
    return HOME_BY_LINE.read(store)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from scratch using streaming change detection."""
    store = Store.scratch(spark)
    grid = stream_table(spark, data_dir, DAILY_GRID)
    ledger.start_ledger(grid, store, interval=CATCH_UP).awaitTermination()
    return store.read(LEDGER).select(*RECORDED_POLL_KEY, *FACT_COLUMNS)


def stream_late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process daily polls in arrival order and return each poll's route and post count."""
    store = Store.scratch(spark)
    grid = stream_table(spark, data_dir, DAILY_GRID)
    monitor.start_daily_job_as_landed(grid, store, interval=CATCH_UP).awaitTermination()
    return store.read(POLL_ROUTES)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures and response times per tab and hour from the fetch log stream."""
    store = Store.scratch(spark)
    fetch_log = _stream_in_batches(spark, data_dir, FETCH_LOG)
    n_partitions = _estimate_state_partitions(spark, data_dir, FETCH_LOG)
    fetches.start_fetch_health(
        fetch_log, store, state_partitions=n_partitions, interval=CATCH_UP
    ).awaitTermination()
    return store.read(FETCH_HEALTH)


def stream_post_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the post stream into threads of updates to each count."""
    store = Store.scratch(spark)
    posts = _stream_in_batches(spark, data_dir, LEDGER)
    threads.start_threads(posts, store, interval=CATCH_UP).awaitTermination()
    return threads.read_threads(store)


def stream_delivery_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and send attempt streams to find messages delivered within ten minutes."""
    store = Store.scratch(spark)
    posts = _stream_in_batches(spark, data_dir, LEDGER)
    attempts = _stream_in_batches(spark, data_dir, SEND_LOG)
    n_partitions = _estimate_state_partitions(spark, data_dir, LEDGER, SEND_LOG)
    deliveries.start_deliveries(
        posts, attempts, store, state_partitions=n_partitions, interval=CATCH_UP
    ).awaitTermination()
    return deliveries.read_deliveries(store)


def _stream_in_batches(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_table(spark, data_dir, table, FILES_PER_BATCH)


def _estimate_state_partitions(
    spark: SparkSession, data_dir: str, *tables: Table
) -> int:
    input_bytes = sum(
        files.size_in_bytes(spark, table_path(data_dir, table)) for table in tables
    )
    return max(
        spark.sparkContext.defaultParallelism,
        input_bytes // INPUT_BYTES_PER_STATE_PARTITION,
    )
