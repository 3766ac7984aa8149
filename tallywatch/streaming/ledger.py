"""Standalone change detection that keeps only the state the alert rule needs.

The stream never reads the ledger. Its state is each sheet's latest poll and the high-water marks of
the cells for that poll's date. Event time advances independently per sheet, so a date is evicted
when its sheet moves past it; a global watermark would drop the polls of lagging sheets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywatch.functions.clock import utc_date
from tallywatch.operators.changes import get_high_water_marks, replay_polls
from tallywatch.operators.daily import DailyPolls, inspect_polls
from tallywatch.operators.routing import APPLIED, get_latest_polls, route_in_poll_order
from tallywatch.operators.skew import skew_aware_join
from tallywatch.operators.stamps import add_poll_change_ids
from tallywatch.schemas import (
    CELL_KEY,
    LEDGER,
    OPEN_MARKS,
    OPEN_MARKS_POLLS,
    POLL_KEY,
    SHEET_KEY,
)
from tallywatch.session import run_concurrently
from tallywatch.settings import DEFAULTS, MonitorSettings
from tallywatch.sources.store import Store
from tallywatch.streaming.runner import POLLING_INTERVAL, for_each_batch


def start_ledger(
    grid: DataFrame,
    store: Store,
    settings: MonitorSettings = DEFAULTS,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Stream daily poll changes to the ledger. Polls must be complete and in order per sheet."""
    return for_each_batch(
        grid,
        store,
        "ledger",
        lambda batch: update_ledger(store, batch, settings),
        interval,
    )


def update_ledger(
    store: Store, grid: DataFrame, settings: MonitorSettings = DEFAULTS
) -> None:
    """Append the changes from new polls to the ledger and update the stored state."""
    layout = settings.daily_layout
    with store.run() as run:
        marks = run.stored(OPEN_MARKS)
        previous_polls = run.stored(OPEN_MARKS_POLLS)
        routed_polls = route_in_poll_order(inspect_polls(grid, layout), previous_polls)
        new_polls = run.materialize(routed_polls.where(F.col("route") == APPLIED))
        cases = DailyPolls.of(grid, layout, new_polls).sighted_cases()
        changes = replay_polls(cases, marks, settings.revision_window)
        all_polls = previous_polls.union(new_polls.select(*POLL_KEY))
        posts, latest_polls = run_concurrently(
            store.spark,
            lambda: run.append(LEDGER, add_poll_change_ids(changes)),
            lambda: run.replace(OPEN_MARKS_POLLS, get_latest_polls(all_polls)),
        )
        previous_marks = marks.withColumnsRenamed(
            {"posted_value": "rec_value", "posted_ts": "ts"}
        )
        updated_marks = get_high_water_marks(
            previous_marks.unionByName(posts.select(*CELL_KEY, "rec_value", "ts"))
        )
        is_open = F.col("rec_dt") >= utc_date("poll_ts")
        run.replace(
            OPEN_MARKS,
            skew_aware_join(updated_marks, latest_polls, SHEET_KEY).where(is_open),
        )
