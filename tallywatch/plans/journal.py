"""Audit logging: record the outcome of each response and warn about issues that need review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.routing import APPLIED, HISTORY_ONLY, REJECTED, mark_newer
from tallywatch.plans.snapshots import HOME
from tallywatch.schemas import (
    FAILED_PAYLOADS,
    JOURNAL,
    LEDGER,
    OUTBOX,
    POLL_KEY,
    REJECTED_ROWS,
    WITHHELD_CHANGES,
)
from tallywatch.sources.store import Index, Run, Store

log = logging.getLogger(__name__)

FAILED, WITHHELD = "failed", "withheld"


def write_journal(
    run: Run, responses: DataFrame, daily_polls: DataFrame, max_changes: int
) -> None:
    """Record the ``outcome`` of each new daily or home response, after the run has applied it."""
    change_counts = (
        run.added(LEDGER).groupBy("sheet_id", "ts").count().toDF(*POLL_KEY, "n_changes")
    )
    message_counts = (
        run.added(OUTBOX).groupBy(*POLL_KEY).count().toDF(*POLL_KEY, "n_messages")
    )
    route = F.col("route")
    daily = (
        daily_polls.join(change_counts, list(POLL_KEY), "left")
        .join(message_counts, list(POLL_KEY), "left")
        .withColumn("tab", F.lit("daily"))
        .withColumn(
            "outcome",
            F.when(F.col("n_changes") > max_changes, WITHHELD).otherwise(route),
        )
        .withColumn("reason", F.when(route == REJECTED, F.col("verdict")))
    )
    home = mark_newer(
        responses.where("tab = 'home' AND reason IS NULL"), HOME.stored_polls(run)
    )
    home = home.withColumn(
        "outcome", F.when(F.col("newer"), APPLIED).otherwise(HISTORY_ONLY)
    )
    failed = responses.where("tab IN ('daily', 'home') AND reason IS NOT NULL")
    entries = daily.unionByName(home, allowMissingColumns=True).unionByName(
        failed.withColumn("outcome", F.lit(FAILED)), allowMissingColumns=True
    )
    run.append(JOURNAL, entries.fillna(0, ["n_changes", "n_messages"]))


def log_warnings(store: Store, since: Index) -> None:
    """Log a warning for each poll withheld since the given index.

    Also logs the total failed fetches, rejected polls and withheld polls for the same period.
    """
    withheld = store.written_since(since, WITHHELD_CHANGES).groupBy(*POLL_KEY).count()
    n_withheld = 0
    for n_withheld, (sheet_id, poll_ts, n_changes) in enumerate(
        withheld.toLocalIterator(), start=1
    ):
        log.warning(
            "withheld %d changes of sheet %d at %s",
            n_changes,
            sheet_id,
            poll_ts.astimezone(),
        )
    n_failed = store.written_since(since, FAILED_PAYLOADS).count()
    n_rejected = (
        store.written_since(since, REJECTED_ROWS).select(*POLL_KEY).distinct().count()
    )
    counts = (n_failed, n_rejected, n_withheld)
    level = logging.WARNING if any(counts) else logging.INFO
    log.log(level, "%d fetches failed, %d polls rejected, %d polls withheld", *counts)
