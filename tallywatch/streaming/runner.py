"""Shared streaming utilities for triggers, checkpoints and micro-batch handling."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.plans.upkeep import compact
from tallywatch.session import get_unset_settings, overridden
from tallywatch.sources.store import Store

POLLING_INTERVAL = timedelta(seconds=60)

# Pass as the interval to process all available data and then stop (the availableNow trigger).
CATCH_UP = None

# Each batch adds a folder to every table it changes. A tier is compacted at this many folders.
FOLDERS_BEFORE_COMPACTION = 16

# State grows unbounded without a watermark, so keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    writer: DataStreamWriter, store: Store, name: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval`` and checkpoints under ``name``."""
    if interval is CATCH_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.option("checkpointLocation", store.progress_folder(name)).start()


def use_rocksdb_state_store(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily apply RocksDB state store defaults while starting a stateful query.

    The number of state ``partitions`` is fixed on first start and defaults to the shuffle partition
    count. Adaptive execution cannot change it, and each partition adds overhead to every batch.
    """
    settings = get_unset_settings(spark, _STATE_SETTINGS)
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return overridden(spark, settings)


def compact_if_needed(store: Store) -> None:
    """Compact the tables that have reached the folder threshold. Called between batches."""
    compact(store, min_folders=FOLDERS_BEFORE_COMPACTION)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` on each batch and compacts the store as needed.

    Spark may replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """

    def process_and_compact(batch: DataFrame, _batch_id: int) -> None:
        process_batch(batch)
        compact_if_needed(store)

    return start_stream(
        stream.writeStream.foreachBatch(process_and_compact), store, name, interval
    )
