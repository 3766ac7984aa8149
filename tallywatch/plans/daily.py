"""The daily job: maintain the daily tab's snapshot and history, and record its changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.alerts import suppress_bursts
from tallywatch.operators.changes import get_high_water_marks, replay_polls
from tallywatch.operators.daily import DailyPolls, inspect_polls
from tallywatch.operators.routing import (
    APPLIED,
    route_in_landing_order,
    route_in_poll_order,
)
from tallywatch.operators.stamps import add_poll_change_ids
from tallywatch.plans.snapshots import DAILY
from tallywatch.schemas import (
    DAILY_HISTORY,
    DAILY_HISTORY_KEY,
    GRID_ROW_KEY,
    LEDGER,
    POLL_KEY,
    REJECTED_ROWS,
    WITHHELD_CHANGES,
)
from tallywatch.session import run_concurrently
from tallywatch.settings import DAILY_LAYOUT, DEFAULTS, DailyLayout, MonitorSettings
from tallywatch.sources.scratch import materialize
from tallywatch.sources.store import Run, Store


def route_grid_polls(
    run: Run,
    grid: DataFrame,
    layout: DailyLayout = DAILY_LAYOUT,
    as_landed: bool = False,
) -> DataFrame:
    """Validate a grid's polls and route them against the stored snapshot.

    Arrival order is determined by ``poll_ts``, or by ``landed_ts`` if ``as_landed`` is set.
    """
    route_fn = route_in_landing_order if as_landed else route_in_poll_order
    inspected = inspect_polls(grid, layout, with_landing=as_landed)
    return run.materialize(
        route_fn(inspected, DAILY.stored_polls(run)).drop("landed_ts")
    )


def prepare_polls(
    run: Run,
    grid: DataFrame,
    layout: DailyLayout = DAILY_LAYOUT,
    as_landed: bool = False,
) -> DailyPolls:
    """Route, compact and materialize a grid's polls so that later steps don't rescan the grid."""
    polls = route_grid_polls(run, grid, layout, as_landed)
    return DailyPolls.of(grid, layout, polls).condensed(run.materialize)


def quarantine_rejected(run: Run, polls: DailyPolls) -> None:
    """Quarantine all rows of rejected polls, along with the rejection reason."""
    run.append_unseen(REJECTED_ROWS, polls.rejected_rows(), GRID_ROW_KEY)


def replace_snapshot(run: Run, polls: DailyPolls) -> None:
    """Replace each sheet's snapshot with its latest applied poll.

    The same run must also call :func:`extend_history`.
    """
    applied = polls.where(F.col("route") == APPLIED)
    DAILY.replace(run, applied.polls, applied.newest_facts, in_history=True)


def extend_history(run: Run, polls: DailyPolls) -> DataFrame:
    """Append previously unseen values to the history and return them."""
    return DAILY.extend_history(
        run, DAILY_HISTORY, polls.first_seen(), DAILY_HISTORY_KEY
    )


def record_changes(
    run: Run, polls: DailyPolls, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Append applied polls' changes to the ledger and return them with a ``suppressed`` flag.

    Bursts are recorded like any other change, so they never trigger alerts later. They are also
    written to the withheld changes table for manual review.
    """
    applied = polls.where(F.col("route") == APPLIED)
    poll_dates = applied.polls.select("sheet_id", F.col("poll_day").alias("rec_dt"))
    high_water_marks = get_high_water_marks(run.stored(LEDGER, like=poll_dates)).drop(
        "n_posts"
    )
    changes = replay_polls(
        applied.sighted_cases(), high_water_marks, settings.revision_window
    )
    posts = run.append(LEDGER, add_poll_change_ids(changes))
    flagged_changes = suppress_bursts(
        posts.withColumnsRenamed({"id": "post_id", "ts": "poll_ts"}),
        settings.max_changes,
    )
    run.append(WITHHELD_CHANGES, flagged_changes.where("suppressed"))
    return flagged_changes


def apply_polls(
    run: Run, polls: DailyPolls, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Update the snapshot, history and ledger, and return changes with a ``suppressed`` flag."""
    *_, flagged_changes = run_concurrently(
        run.spark,
        lambda: replace_snapshot(run, polls),
        lambda: extend_history(run, polls),
        lambda: record_changes(run, polls, settings),
    )
    return flagged_changes


def run_daily_job(
    store: Store, grid: DataFrame, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Apply daily tab polls to a store and return their changes, including ``suppressed`` ones."""
    with store.run(sheets_of=grid) as run:
        polls = prepare_polls(run, grid, settings.daily_layout)
        quarantine_rejected(run, polls)
        return apply_polls(run, polls, settings)


def refresh_snapshot(
    store: Store, grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> None:
    """Update only the snapshot, parsing data rows from just each sheet's latest applied poll."""
    with store.run(sheets_of=grid) as run:
        applied = route_grid_polls(run, grid, layout).where(F.col("route") == APPLIED)

        def extract_facts(latest_polls: DataFrame) -> DataFrame:
            selected_polls = applied.join(latest_polls, list(POLL_KEY), "semi")
            return DailyPolls.picked(grid, layout, selected_polls).facts()

        DAILY.replace(run, applied, extract_facts)


def rebuild_ledger(
    store: Store, polls: DailyPolls, settings: MonitorSettings = DEFAULTS
) -> DataFrame:
    """Overwrite the ledger by replaying the polls from an empty state.

    Returns the posts, each with its ``previous_value`` from before the increase.
    """
    changes = replay_polls(polls.sighted_cases(), window=settings.revision_window)
    posts = materialize(add_poll_change_ids(changes))
    with store.run() as run:
        run.replace(LEDGER, posts)
    return posts
