"""Streaming entry points for the full monitor and its individual stages.

A poll is validated as a unit, using its header, change count and totals, so it must arrive in a
single micro-batch. No watermark is set, because corrections to past dates must reach the history
however late they arrive. State is kept in the store's tables and shared with the batch jobs.
"""

from collections.abc import Callable
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.operators.daily import DailyPolls, inspect_polls
from tallywatch.plans import daily, home
from tallywatch.plans.ingest import ingest
from tallywatch.plans.journal import log_warnings
from tallywatch.plans.monitor import Monitor
from tallywatch.plans.snapshots import HOME_BY_LINE
from tallywatch.plans.startup import create_tables
from tallywatch.schemas import DAILY_GRID, HOME_GRID, POLL_KEY, POLL_ROUTES, Table
from tallywatch.settings import DEFAULTS, MonitorSettings
from tallywatch.sources.store import Store
from tallywatch.sources.tables import empty_table, stream_table
from tallywatch.streaming.runner import POLLING_INTERVAL, for_each_batch


def start_monitor(
    store: Store,
    data_dir: str,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Run the full monitor on new files in the daily and home grid tables of ``data_dir``.

    A poll may span several files, so each micro-batch reads all new files. Sheet settings and
    aliases are reloaded for each batch, so they can change while the stream is running.
    """
    spark = store.spark

    def stream_file_paths(table: Table) -> DataFrame:
        df = stream_table(spark, data_dir, table)
        return df.select(F.lit(table.name), "_metadata.file_path")

    # Filters and projections aren't pushed down to a batch's source files, so read them directly.
    def apply_batch(monitor: Monitor, batch: DataFrame) -> None:
        new_files = batch.distinct().collect()

        def read_grid(table: Table) -> DataFrame:
            paths = [unquote(uri) for name, uri in new_files if name == table.name]
            reader = spark.read.schema(table.schema)
            return reader.parquet(*paths) if paths else empty_table(spark, table)

        monitor.apply_grids(read_grid(DAILY_GRID), read_grid(HOME_GRID))

    file_paths = stream_file_paths(DAILY_GRID).union(stream_file_paths(HOME_GRID))
    return _start_monitor_stream(
        file_paths, "monitor", apply_batch, store, data_dir, settings, interval
    )


def start_payload_monitor(
    payloads: DataFrame,
    store: Store,
    data_dir: str,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Like :func:`start_monitor`, but for raw payloads, where a poll is always complete."""
    apply_batch = Monitor.apply_payloads
    return _start_monitor_stream(
        payloads, "payload_monitor", apply_batch, store, data_dir, settings, interval
    )


def start_landing_monitor(
    lines: DataFrame,
    store: Store,
    data_dir: str,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Like :func:`start_payload_monitor`, for :func:`tallywatch.sources.landing.stream_landing`."""
    apply_batch = Monitor.apply_landed
    return _start_monitor_stream(
        lines, "landing_monitor", apply_batch, store, data_dir, settings, interval
    )


def start_ingest(
    payloads: DataFrame, store: Store, interval: timedelta | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Parse streamed payloads into grid rows, recording failures and a receipt per payload."""
    return for_each_batch(
        payloads, store, "ingest", lambda batch: ingest(store, batch), interval
    )


def start_daily_history(
    grid: DataFrame,
    store: Store,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Append new values from complete daily polls to the history. Polls may arrive in any order."""
    layout = settings.daily_layout

    def process_batch(batch: DataFrame) -> None:
        with store.run(sheets_of=batch) as run:
            polls = run.materialize(inspect_polls(batch, layout))
            daily.extend_history(run, DailyPolls.of(batch, layout, polls))

    return for_each_batch(grid, store, "daily_history", process_batch, interval)


def start_home_history(
    grid: DataFrame,
    store: Store,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Append new home values to the history. Rows are independent, so a poll may span batches."""

    def process_batch(batch: DataFrame) -> None:
        with store.run(sheets_of=batch) as run:
            home.extend_history(run, home.HomePolls.of(batch, settings.home_layout))

    return for_each_batch(grid, store, "home_history", process_batch, interval)


def start_home_lines(
    grid: DataFrame,
    store: Store,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Snapshot the numbered lines of each sheet's latest home poll, regardless of arrival order."""

    def process_batch(batch: DataFrame) -> None:
        with store.run(sheets_of=batch) as run:
            home.replace_snapshot(
                run, home.HomePolls.of(batch, settings.home_layout), HOME_BY_LINE
            )

    return for_each_batch(grid, store, "home_lines", process_batch, interval)


def start_daily_job_as_landed(
    grid: DataFrame,
    store: Store,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Run the daily job on polls in arrival order, recording each poll's route and post count.

    A poll that arrives after a newer one only updates the history, even within the same batch.
    """

    def process_batch(batch: DataFrame) -> None:
        with store.run(sheets_of=batch) as run:
            polls = daily.prepare_polls(
                run, batch, settings.daily_layout, as_landed=True
            )
            daily.quarantine_rejected(run, polls)
            post_counts = (
                daily.apply_polls(run, polls, settings).groupBy(*POLL_KEY).count()
            )
            routes = polls.polls.join(post_counts, list(POLL_KEY), "left")
            n_posts = F.coalesce("count", F.lit(0))
            run.append_unseen(
                POLL_ROUTES, routes.withColumn("n_posts", n_posts), POLL_KEY
            )

    return for_each_batch(grid, store, "daily_as_landed", process_batch, interval)


def _start_monitor_stream(
    stream: DataFrame,
    name: str,
    apply_batch: Callable[[Monitor, DataFrame], None],
    store: Store,
    data_dir: str,
    settings: MonitorSettings,
    interval: timedelta | None,
) -> StreamingQuery:
    def process_batch(batch: DataFrame) -> None:
        monitor = Monitor.start(store, data_dir, settings)
        base_index = store.index()
        apply_batch(monitor, batch)
        log_warnings(store, base_index)

    create_tables(store, data_dir)
    return for_each_batch(stream, store, name, process_batch, interval)
