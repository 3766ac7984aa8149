"""The home job: maintain the home tab's snapshot and history. It produces no alerts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.metrics import count_metrics_rows, get_metrics_row_spans
from tallywatch.operators.routing import mark_newer, get_latest_polls
from tallywatch.operators.skew import skew_aware_join
from tallywatch.plans.snapshots import HOME, Snapshot
from tallywatch.schemas import (
    GRID_ROW_KEY,
    HOME_GRID,
    HOME_HISTORY,
    HOME_HISTORY_KEY,
    POLL_KEY,
)
from tallywatch.session import run_concurrently
from tallywatch.settings import HOME_LAYOUT, MetricsLayout
from tallywatch.sources.store import Run, Store
from tallywatch.sources.tables import require_filled


class HomePolls(NamedTuple):
    """Job inputs derived from a grid: each sheet's ``newest`` poll and metrics row ``spans``."""

    newest: DataFrame
    spans: DataFrame

    @classmethod
    def of(cls, grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT) -> "HomePolls":
        return cls(get_latest_polls(grid), get_metrics_row_spans(grid, layout))


def prepare(
    run: Run, grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> HomePolls:
    """Validate a grid and materialize its row spans so that later steps don't rescan its cells."""
    # Territories and measures are never null after cleaning, so only the keys need a null check.
    require_filled(grid, GRID_ROW_KEY, HOME_GRID.name)
    polls = HomePolls.of(grid, layout)
    return polls._replace(spans=run.materialize(polls.spans))


def replace_snapshot(
    run: Run, polls: HomePolls, snapshot: Snapshot = HOME, in_history: bool = False
) -> None:
    """Replace the snapshot of each sheet whose latest poll is newer than the stored one."""
    newer_polls = mark_newer(polls.newest, snapshot.stored_polls(run)).where("newer")
    last_seen_rows = polls.spans.withColumnRenamed("last_ts", "poll_ts")
    snapshot.replace(
        run,
        newer_polls,
        lambda latest_polls: skew_aware_join(
            last_seen_rows, latest_polls, POLL_KEY, "semi"
        ),
        in_history,
    )


def extend_history(run: Run, polls: HomePolls) -> DataFrame:
    """Append previously unseen metrics to the history and return them."""
    records = polls.spans.select(*HOME_HISTORY_KEY, F.col("first_ts").alias("ts"))
    return HOME.extend_history(run, HOME_HISTORY, records, HOME_HISTORY_KEY)


def apply_polls(run: Run, polls: HomePolls) -> DataFrame:
    """Update the snapshot and history, and return the new history rows."""
    _, new_rows = run_concurrently(
        run.spark,
        lambda: replace_snapshot(run, polls, in_history=True),
        lambda: extend_history(run, polls),
    )
    return new_rows


def run_home_job(
    store: Store, grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Apply home tab polls to a store and return a summary row per poll.

    ``n_rows`` counts the poll's metrics rows and ``n_new`` the rows it added to the history.
    ``replaced`` indicates whether it was newer than the stored snapshot.
    """
    with store.run(sheets_of=grid) as run:
        new_rows = apply_polls(run, prepare(run, grid, layout))
    new_row_counts = new_rows.groupBy("sheet_id", F.col("ts").alias("poll_ts")).agg(
        F.count("*").alias("n_new")
    )
    polls = count_metrics_rows(grid, layout).join(
        new_row_counts, list(POLL_KEY), "left"
    )
    return mark_newer(polls, HOME.stored_polls(run)).select(
        *POLL_KEY,
        "n_rows",
        F.coalesce("n_new", F.lit(0)).alias("n_new"),
        F.col("newer").alias("replaced"),
    )
