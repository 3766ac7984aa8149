"""Stored snapshots, replaced per sheet.

A replacement writes only the polled sheets and records the source poll. Reads return the rows from
each sheet's latest recorded poll. Compaction permanently removes the superseded rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.routing import get_latest_polls
from tallywatch.operators.sightings import get_first_occurrences, get_new_occurrences
from tallywatch.operators.skew import skew_aware_join, broadcast_if_few_rows
from tallywatch.operators.stamps import add_history_ids
from tallywatch.schemas import (
    DAILY_SNAPSHOT,
    DAILY_SNAPSHOT_POLLS,
    HOME_LINES,
    HOME_LINES_POLLS,
    HOME_SNAPSHOT,
    HOME_SNAPSHOT_POLLS,
    POLL_KEY,
    SHEET_KEY,
    Table,
)
from tallywatch.sources.store import Run, Store

# Maximum number of records to broadcast for a lookup against a history table.
SMALL_SNAPSHOT_THRESHOLD = 100_000


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's data table (``rows``) and the table tracking its replacements (``polls``)."""

    rows: Table
    polls: Table

    def read(self, store: Store) -> DataFrame:
        """Return the current rows for every sheet."""
        latest_polls = get_latest_polls(store.read(self.polls)).withColumnRenamed(
            "poll_ts", "replaced_ts"
        )
        return (
            skew_aware_join(store.read(self.rows), latest_polls, SHEET_KEY)
            .where(F.col("poll_ts") == F.coalesce("replaced_ts", "poll_ts"))
            .select(*self.rows.columns)
        )

    def stored_polls(self, run: Run) -> DataFrame:
        """Return each sheet's latest stored poll. Only a newer poll can replace the snapshot.

        The polls of imported rows are recorded once, so that later runs don't rescan those rows.
        """
        first_polls = Table(
            f"{self.rows.name}_first_polls", "sheet_id bigint, poll_ts timestamp"
        )
        if first_polls.name not in run.folders:
            run.create(first_polls)
            if run.has_stored(self.rows):
                run.append(first_polls, get_latest_polls(run.whole(self.rows)))
        poll_keys = run.stored(self.polls).select(*POLL_KEY)
        return get_latest_polls(
            poll_keys.union(run.stored(first_polls)).union(run.added(first_polls))
        )

    def replace(
        self,
        run: Run,
        polls: DataFrame,
        get_rows: Callable[[DataFrame], DataFrame],
        in_history: bool = False,
    ) -> None:
        """Replace each sheet's rows with the ``get_rows`` result for its latest poll in ``polls``.

        All ``polls`` must be newer than :meth:`stored_polls`. Set ``in_history`` only if the same
        run also appends their values to the history.
        """
        latest_polls = get_latest_polls(polls).withColumn(
            "in_history", F.lit(in_history)
        )
        poll_keys = run.append(self.polls, latest_polls).select(*POLL_KEY)
        run.append(
            self.rows, get_rows(broadcast_if_few_rows(poll_keys, poll_keys.count()))
        )

    def extend_history(
        self, run: Run, history: Table, records: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append the records missing from this snapshot's history and return them.

        Records are deduplicated by ``key_cols``, keeping the earliest ``ts``.

        Nearly all polled records are already in the snapshot, and so known to be in the history.
        Only the rest are looked up, reading just the partitions for their dates and sheets. If
        there are few enough, they are broadcast to avoid shuffling the history.
        """
        if run.has_stored(self.polls):
            polls_in_history = _get_latest_poll_metadata(run.stored(self.polls)).where(
                "in_history"
            )
            min_poll_ts = polls_in_history.select(F.min("poll_ts")).scalar()
            recent_rows = run.stored(self.rows).where(F.col("poll_ts") >= min_poll_ts)
            records = records.join(
                skew_aware_join(recent_rows, polls_in_history, POLL_KEY, "semi"),
                list(key_cols),
                "anti",
            )
        if run.has_stored(history):
            records = run.materialize(records)
            existing_records = run.stored(history, like=records)
            if records.count() <= SMALL_SNAPSHOT_THRESHOLD:
                existing_records = existing_records.join(
                    F.broadcast(records), list(key_cols), "semi"
                )
            new_records = get_new_occurrences(records, existing_records, key_cols)
        else:
            new_records = get_first_occurrences(records, key_cols)
        return run.append(history, add_history_ids(new_records, key_cols))


DAILY = Snapshot(DAILY_SNAPSHOT, DAILY_SNAPSHOT_POLLS)
HOME = Snapshot(HOME_SNAPSHOT, HOME_SNAPSHOT_POLLS)
HOME_BY_LINE = Snapshot(HOME_LINES, HOME_LINES_POLLS)

SNAPSHOTS = (DAILY, HOME, HOME_BY_LINE)
SNAPSHOT_TABLES = [
    table for snapshot in SNAPSHOTS for table in (snapshot.rows, snapshot.polls)
]


def read_current(store: Store, table: Table) -> DataFrame:
    """Read any table from a store, excluding rows superseded by later polls."""
    for snapshot in SNAPSHOTS:
        if table == snapshot.rows:
            return snapshot.read(store)
        if table == snapshot.polls:
            return _get_latest_poll_metadata(store.read(table))
    return store.read(table)


def _get_latest_poll_metadata(polls: DataFrame) -> DataFrame:
    latest_poll = F.max(F.struct("poll_ts", "in_history")).alias("newest")
    return polls.groupBy("sheet_id").agg(latest_poll).select("sheet_id", "newest.*")
