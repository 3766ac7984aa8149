"""Streaming aggregation of the fetch log into health metrics per tab and hour."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.clock import hour_start
from tallywatch.schemas import FETCH_HEALTH
from tallywatch.sources.store import Store
from tallywatch.streaming.runner import (
    POLLING_INTERVAL,
    start_stream,
    use_rocksdb_state_store,
)

TOO_MANY_REQUESTS = 429


def aggregate_hourly_health(fetch_log: DataFrame) -> DataFrame:
    """Deduplicate fetches and compute counts, failures and mean latency per tab and UTC hour."""
    is_ok = F.col("outcome") == "ok"
    return (
        fetch_log.dropDuplicates(["fetch_id", "poll_ts"])
        .groupBy("tab", hour_start("poll_ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(~is_ok).alias("n_failed"),
            F.count_if(F.col("outcome") == "timeout").alias("n_timeouts"),
            F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("n_throttled"),
            F.avg(F.when(is_ok, F.col("duration_ms"))).alias("mean_ok_ms"),
        )
    )


def start_fetch_health(
    fetch_log: DataFrame,
    store: Store,
    state_partitions: int | None = None,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Stream :func:`aggregate_hourly_health` results to the store. Late rows are never dropped.

    The table has one row per tab and hour regardless of fetch volume, so each batch replaces it.
    """

    def write_batch(hourly_metrics: DataFrame, _batch_id: int) -> None:
        with store.run() as run:
            run.replace(FETCH_HEALTH, hourly_metrics)

    writer = (
        aggregate_hourly_health(fetch_log)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    with use_rocksdb_state_store(store.spark, state_partitions):
        return start_stream(writer, store, "fetch_health", interval)
