"""The monitor's final step: dispatch outbox messages to channel senders and log the results."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import (
    skew_aware_join,
    broadcast_if_few_rows,
    add_row_number,
)
from tallywatch.schemas import DISPATCH_LOG, OUTBOX, POLL_KEY
from tallywatch.sources.scratch import materialized
from tallywatch.sources.shipping import ship_code
from tallywatch.sources.store import Store

SENT = "sent"
FAILED = "failed"
DRY_RUN = "dry_run"

# Maximum messages sent per sheet and channel in one batch. The log is committed after each batch.
MESSAGES_PER_BATCH = 10_000

_FEED_KEY = ("sheet_id", "channel")
_RESULT_COLUMNS = ("outcome", "receipt", "error")


class Message(NamedTuple):
    """The input to a sender. ``payload`` is the channel's JSON body."""

    post_id: int
    sheet_id: int
    status: str | None
    media: str | None
    payload: str


# Runs on the executors. Raises on failure, and may return a receipt to store in the log.
Sender = Callable[[Message], str | None]


def rehearse_chat(message: Message) -> str:
    """Dry-run a chat message, returning the content that would be sent as the receipt."""
    return _build_dry_run_receipt(status=message.status)


def rehearse_social(message: Message) -> str:
    """Dry-run a social message. Like :func:`rehearse_chat`, but also requires an image."""
    return _build_dry_run_receipt(status=message.status, media=message.media)


DRY_RUN_SENDERS = {"chat": rehearse_chat, "social": rehearse_social}


def dispatch(
    store: Store,
    senders: Mapping[str, Sender],
    messages_per_wave: int = MESSAGES_PER_BATCH,
) -> None:
    """Send outbox messages not yet in the dispatch log, for the channels that have a sender.

    Messages for the same sheet and channel are sent sequentially in ``poll_ts`` order. Failures are
    logged with their error, are never retried, and don't block other messages. Disabled messages
    are logged as dry runs without calling a sender.

    A logged message is never resent. A message that was sent but not yet logged when a task or the
    job crashed is sent again; senders that must be idempotent can deduplicate on ``post_id``.
    """
    ship_code(store.spark)
    routable = store.read(OUTBOX).where(F.col("channel").isin(*senders))
    unlogged = routable.join(
        store.read(DISPATCH_LOG), [*POLL_KEY, "post_id", "channel"], "anti"
    )
    with materialized(unlogged) as pending, _split_into_batches(
        pending, messages_per_wave
    ) as batched:
        for batch_idx in range(batched.agg(F.max("wave")).first()[0] or 0):
            batch = batched.where(F.col("wave") == batch_idx + 1)
            dry_runs = batch.where("NOT enabled").withColumn("outcome", F.lit(DRY_RUN))
            send_results = _send_messages(batch.where("enabled"), dict(senders))
            with store.run() as run:
                run.append(
                    DISPATCH_LOG,
                    send_results.unionByName(dry_runs, allowMissingColumns=True),
                )


@contextmanager
def _split_into_batches(
    messages: DataFrame, messages_per_wave: int
) -> Iterator[DataFrame]:
    """Yield messages with a batch number in ``wave``, ranking only feeds that exceed one batch."""
    keys = [*_FEED_KEY, "enabled"]
    feed_counts = messages.where("enabled").groupBy(*keys).count()
    with materialized(
        feed_counts.where(F.col("count") > messages_per_wave)
    ) as large_feeds:
        single_batch = messages.withColumn("wave", F.lit(1))
        n_large_feeds = large_feeds.count()
        if not n_large_feeds:
            yield single_batch
            return
        lookup = broadcast_if_few_rows(large_feeds, n_large_feeds)
        numbered = add_row_number(
            skew_aware_join(messages, lookup, keys, "semi"),
            "place",
            ["poll_ts"],
            _FEED_KEY,
        )
        batch_number = F.ceil(F.col("place") / messages_per_wave)
        with materialized(
            numbered.withColumn("wave", batch_number).drop("place")
        ) as multi_batch:
            yield skew_aware_join(single_batch, lookup, keys, "anti").unionByName(
                multi_batch
            )


def _send_messages(messages: DataFrame, senders: dict[str, Sender]) -> DataFrame:
    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["channel", *Message._fields]).to_pylist()
            results = [
                _try_send(senders[row.pop("channel")], Message(**row)) for row in rows
            ]
            for name, values in zip(_RESULT_COLUMNS, zip(*results)):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    output_template = messages.withColumns(
        dict.fromkeys(_RESULT_COLUMNS, F.lit(None).cast("string"))
    )
    sorted_messages = messages.repartition(*_FEED_KEY).sortWithinPartitions("poll_ts")
    return sorted_messages.mapInArrow(send_partition, output_template.schema)


def _try_send(sender: Sender, message: Message) -> tuple[str, str | None, str | None]:
    try:
        receipt = sender(message)
    except Exception as error:
        return FAILED, None, f"{type(error).__name__}: {error}"
    return SENT, None if receipt is None else str(receipt), None


def _build_dry_run_receipt(**fields: str | None) -> str:
    if missing := [name for name, value in fields.items() if value is None]:
        raise ValueError(f"no {' or '.join(missing)} to send")
    return json.dumps(fields, ensure_ascii=False)
