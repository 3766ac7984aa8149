"""Stream-stream join of posts with their delivery attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.clock import micros_between
from tallywatch.schemas import Table
from tallywatch.sources import files
from tallywatch.sources.store import Store
from tallywatch.sources.tables import empty_table
from tallywatch.streaming.runner import (
    POLLING_INTERVAL,
    start_stream,
    use_rocksdb_state_store,
)

DEADLINE = timedelta(minutes=10)

PROMPT_DELIVERIES = Table(
    "prompt_deliveries",
    "send_id bigint, post_id bigint, channel string, sheet_id bigint, rec_territory string, "
    "latency_ms bigint",
)


def join_on_time_deliveries(
    posts: DataFrame,
    attempts: DataFrame,
    deadline: timedelta = DEADLINE,
    salts: int = 1,
) -> DataFrame:
    """Return the successful attempts made between their post's ``ts`` and ``ts + deadline``.

    Either side may arrive arbitrarily late, and attempts are deduplicated. Adaptive execution
    cannot handle skew in a stateful join, so increase ``salts`` if individual posts get very many
    attempts. The cost is one copy of every post in state per salt.
    """
    successful_attempts = (
        attempts.where(F.col("outcome") == "sent")
        .select("send_id", "post_id", "channel", "sent_ts")
        .dropDuplicates(["send_id", "sent_ts"])
        .withColumn("salt", F.pmod(F.hash("send_id"), F.lit(salts)))
    )
    salted_posts = posts.select(
        "id",
        "ts",
        "sheet_id",
        "rec_territory",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("post_salt"),
    )
    keys_match = (F.col("post_id") == F.col("id")) & (
        F.col("salt") == F.col("post_salt")
    )
    within_deadline = F.col("sent_ts").between(
        F.col("ts"), F.col("ts") + F.lit(deadline)
    )
    return (
        successful_attempts.join(salted_posts, keys_match & within_deadline)
        .withColumn("latency_ms", F.floor(micros_between("ts", "sent_ts") / 1_000))
        .select(*PROMPT_DELIVERIES.columns)
    )


def start_deliveries(
    posts: DataFrame,
    attempts: DataFrame,
    store: Store,
    deadline: timedelta = DEADLINE,
    salts: int = 1,
    state_partitions: int | None = None,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Append the output of :func:`join_on_time_deliveries` to a store folder, exactly once."""
    writer = join_on_time_deliveries(
        posts, attempts, deadline, salts
    ).writeStream.format("parquet")
    with use_rocksdb_state_store(store.spark, state_partitions):
        return start_stream(
            writer.option("path", _deliveries_path(store)),
            store,
            "deliveries",
            interval,
        )


def read_deliveries(store: Store) -> DataFrame:
    """Read the deliveries matched so far."""
    if not files.exists(store.spark, _deliveries_path(store)):
        return empty_table(store.spark, PROMPT_DELIVERIES)
    return store.spark.read.schema(PROMPT_DELIVERIES.schema).parquet(
        _deliveries_path(store)
    )


def _deliveries_path(store: Store) -> str:
    return f"{store.root}/{PROMPT_DELIVERIES.name}"
