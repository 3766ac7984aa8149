"""The end-to-end monitor: process polls from both tabs into messages for both channels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallywatch.operators.alerts import (
    suppress_bursts,
    build_poll_alerts,
    build_snapshot_alerts,
)
from tallywatch.operators.changes import detect_snapshot_changes
from tallywatch.operators.messages import fan_out_to_channels, with_status_message
from tallywatch.operators.stamps import add_snapshot_change_ids
from tallywatch.plans import daily, home
from tallywatch.plans.ingest import ingest_new_payloads, ingest_landed_lines
from tallywatch.plans.journal import write_journal
from tallywatch.plans.snapshots import DAILY
from tallywatch.plans.startup import create_tables
from tallywatch.schemas import (
    COUNTRY_ALIASES,
    GRID_ROWS,
    LEDGER,
    OUTBOX,
    POLL_KEY,
    SHEETS,
)
from tallywatch.session import run_concurrently
from tallywatch.settings import DEFAULTS, MonitorSettings
from tallywatch.sources.aliases import build_iso_aliases
from tallywatch.sources.scratch import materialized
from tallywatch.sources.store import Run, Store
from tallywatch.sources.tables import empty_table, has_table, read_table


@dataclass(frozen=True)
class Monitor:
    """Monitors any number of sheets, keeping per-sheet state in ``store``.

    Messages are written to the store's outbox and sent by :mod:`tallywatch.plans.dispatch`.
    """

    store: Store
    sheets: DataFrame
    aliases: DataFrame
    settings: MonitorSettings = DEFAULTS

    @classmethod
    def start(
        cls, store: Store, data_dir: str, settings: MonitorSettings = DEFAULTS
    ) -> "Monitor":
        """Create a monitor from the sheets and aliases tables in ``data_dir``.

        Without a sheets table, all channels are disabled. Aliases default to the ISO countries.
        Missing state tables are created, initialized from any matching tables in ``data_dir``.
        """
        spark = store.spark
        if has_table(spark, data_dir, SHEETS):
            sheets = read_table(spark, data_dir, SHEETS)
        else:
            sheets = empty_table(spark, SHEETS)
        if has_table(spark, data_dir, COUNTRY_ALIASES):
            aliases = read_table(spark, data_dir, COUNTRY_ALIASES)
        else:
            aliases = build_iso_aliases(spark)
        return cls(create_tables(store, data_dir), sheets, aliases, settings)

    def apply_grids(self, daily_grid: DataFrame, home_grid: DataFrame) -> None:
        """Apply complete polls in ``poll_ts`` order. Reapplying a poll is a no-op."""
        poll_keys = daily_grid.select(*POLL_KEY).union(home_grid.select(*POLL_KEY))
        with self.store.run(sheets_of=poll_keys) as run:
            self._apply(run, daily_grid, home_grid)

    def apply_payloads(self, payloads: DataFrame) -> None:
        """Apply raw responses for the ``daily`` and ``home`` tabs, and journal each outcome.

        Failed fetches don't count as polls, and previously ingested responses are skipped.
        """
        with self.store.run(sheets_of=payloads) as run:
            self._apply_replies(run, ingest_new_payloads(run, payloads))

    def apply_landed(self, lines: DataFrame) -> None:
        """Apply landing file lines like :meth:`apply_payloads`, reading the files only once."""
        with materialized(lines) as landed, self.store.run(sheets_of=landed) as run:
            self._apply_replies(run, ingest_landed_lines(run, landed))

    def announce_snapshot(self) -> None:
        """Append the stored snapshot's alerts to the outbox, skipping any already there.

        Intended for state imported from a monitor that stopped before alerting on its last poll.
        The ledger is not modified; the messages use the same IDs that their posts get from
        :func:`tallywatch.plans.upkeep.recover_interrupted_polls`.
        """
        snapshot = DAILY.read(self.store)
        settings = self.settings
        with self.store.run() as run:
            changes = detect_snapshot_changes(
                snapshot, run.stored(LEDGER), settings.revision_window
            )
            posts = add_snapshot_change_ids(changes).withColumnRenamed("id", "post_id")
            alerts = build_snapshot_alerts(
                suppress_bursts(posts, settings.max_changes), snapshot
            )
            run.append_unseen(
                OUTBOX, self._addressed(run, alerts), [*POLL_KEY, "post_id"]
            )

    def outbox(self) -> DataFrame:
        return self.store.read(OUTBOX)

    def _apply_replies(self, run: Run, responses: DataFrame) -> None:
        rows = run.added(GRID_ROWS)
        daily_polls = self._apply(
            run, rows.where("tab = 'daily'"), rows.where("tab = 'home'")
        )
        write_journal(run, responses, daily_polls, self.settings.max_changes)

    def _apply(
        self, run: Run, daily_grid: DataFrame, home_grid: DataFrame
    ) -> DataFrame:
        """Apply both grids and return the daily polls with their routes."""
        settings = self.settings
        daily_polls, home_polls = run_concurrently(
            run.spark,
            lambda: daily.prepare_polls(run, daily_grid, settings.daily_layout),
            lambda: home.prepare(run, home_grid, settings.home_layout),
        )

        def record_changes_and_enqueue_alerts() -> None:
            alerts = build_poll_alerts(
                daily.record_changes(run, daily_polls, settings), daily_polls
            )
            run.append(OUTBOX, self._addressed(run, alerts))

        daily.quarantine_rejected(run, daily_polls)
        home.apply_polls(run, home_polls)
        run_concurrently(
            run.spark,
            lambda: daily.replace_snapshot(run, daily_polls),
            lambda: daily.extend_history(run, daily_polls),
            record_changes_and_enqueue_alerts,
        )
        return daily_polls.polls

    def _addressed(self, run: Run, alerts: DataFrame) -> DataFrame:
        wording = self.settings.wording
        return fan_out_to_channels(
            with_status_message(
                alerts, self.aliases, self.sheets, wording, run.materialize
            )
        )
