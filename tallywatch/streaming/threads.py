"""Sessionize posts into threads: consecutive updates to one cell, less than an hour apart.

A late post can extend a thread or merge two, regardless of their age. Spark's session windows only
support this by retaining and re-emitting every thread in each batch. Instead, each batch rewrites
only the threads of the affected cells, versioned by batch id, and reads use the latest version.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.clock import to_micros, micros_between
from tallywatch.schemas import CELL_KEY, POST_THREADS
from tallywatch.settings import REVISION_WINDOW
from tallywatch.sources.store import Store
from tallywatch.streaming.runner import (
    POLLING_INTERVAL,
    start_stream,
    compact_if_needed,
)


def build_partial_threads(
    posts: DataFrame, gap: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Pre-aggregate posts per cell and ``gap``-sized tumbling window; such posts share a thread."""
    ts = F.unix_micros("ts")
    window_start = (ts - F.pmod(ts, F.lit(to_micros(gap)))).alias("slot")
    return (
        posts.groupBy(*CELL_KEY, window_start)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_posts"),
            F.max("rec_value").alias("max_value"),
        )
        .drop("slot")
    )


def merge_threads(threads: DataFrame, gap: timedelta = REVISION_WINDOW) -> DataFrame:
    """Merge each cell's partial or full threads that overlap or are less than ``gap`` apart."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("first_ts")
    max_previous_ts = F.max("last_ts").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        threads.withColumn(
            "starts", micros_between(max_previous_ts, "first_ts") >= to_micros(gap)
        )
        .withColumn("thread", F.count_if("starts").over(cell_window))
        .groupBy(*CELL_KEY, "thread")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_posts").alias("n_posts"),
            F.max("max_value").alias("max_value"),
        )
        .drop("thread")
    )


def add_posts(
    store: Store, posts: DataFrame, batch_id: int, gap: timedelta = REVISION_WINDOW
) -> None:
    """Merge a batch of posts into the stored threads, unless that batch is already committed."""
    with store.run(sheets_of=posts) as run:
        stored_threads = run.stored(POST_THREADS)
        if not stored_threads.where(F.col("batch_id") == batch_id).isEmpty():
            return
        partial_threads = build_partial_threads(posts, gap)
        affected_threads = _get_latest_versions(
            stored_threads.join(partial_threads, list(CELL_KEY), "semi")
        )
        threads = merge_threads(partial_threads.unionByName(affected_threads), gap)
        run.append(
            POST_THREADS, threads.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )


def read_threads(store: Store) -> DataFrame:
    """Read the latest version of all threads, including those still open."""
    return _get_latest_versions(store.read(POST_THREADS))


def start_threads(
    posts: DataFrame,
    store: Store,
    gap: timedelta = REVISION_WINDOW,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Incrementally update the stored threads from posts that may arrive in any order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        add_posts(store, batch, batch_id, gap)
        compact_if_needed(store)

    return start_stream(
        posts.writeStream.foreachBatch(process_batch), store, "threads", interval
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_batch_ids = versions.groupBy(*CELL_KEY).agg(
        F.max("batch_id").alias("batch_id")
    )
    return versions.join(latest_batch_ids, [*CELL_KEY, "batch_id"], "semi").drop(
        "batch_id"
    )
