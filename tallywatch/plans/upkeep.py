"""Store maintenance: recover interrupted polls, archive old posts and compact small files."""

from collections import Counter
from collections.abc import Iterable
from datetime import timedelta
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.clock import utc_date
from tallywatch.operators.changes import detect_snapshot_changes
from tallywatch.operators.skew import skew_aware_join
from tallywatch.operators.stamps import add_snapshot_change_ids, add_history_ids
from tallywatch.plans.snapshots import DAILY, SNAPSHOT_TABLES, read_current
from tallywatch.schemas import (
    DAILY_HISTORY,
    DAILY_HISTORY_KEY,
    LEDGER,
    LEDGER_ARCHIVE,
    SHEET_KEY,
    STORED_TABLES,
    Table,
)
from tallywatch.session import run_concurrently
from tallywatch.settings import REVISION_WINDOW
from tallywatch.sources.store import Store, tier


def recover_interrupted_polls(
    store: Store, window: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Backfill missing history and ledger rows from the daily snapshot.

    Use this for state inherited from a monitor that stopped just after writing its snapshot.
    Returns the appended rows, with a ``target`` column identifying the destination table.
    """
    snapshot = DAILY.read(store).where(F.col("rec_value").isNotNull())
    first_seen = snapshot.groupBy(*DAILY_HISTORY_KEY).agg(F.min("poll_ts").alias("ts"))
    history_rows = add_history_ids(first_seen, DAILY_HISTORY_KEY)
    with store.run() as run:
        changes = detect_snapshot_changes(snapshot, run.stored(LEDGER), window)
        added_history, added_ledger = run_concurrently(
            store.spark,
            lambda: run.append_unseen(DAILY_HISTORY, history_rows, DAILY_HISTORY_KEY),
            lambda: run.append(LEDGER, add_snapshot_change_ids(changes)),
        )
    return added_history.withColumn("target", F.lit("history")).unionByName(
        added_ledger.withColumn("target", F.lit("ledger"))
    )


def archive_old_posts(store: Store) -> None:
    """Move posts dated before their sheet's snapshot date from the ledger to the archive.

    A poll only raises alerts for its own date, so later polls never need these posts. Sheets
    without a snapshot keep all their posts.
    """
    cutoffs = (
        DAILY.read(store)
        .groupBy("sheet_id")
        .agg(utc_date(F.min("poll_ts")).alias("cutoff"))
    )
    is_expired = F.coalesce(F.col("rec_dt") < F.col("cutoff"), F.lit(False))
    with store.run() as run:
        posts = skew_aware_join(run.stored(LEDGER), cutoffs, SHEET_KEY)
        archived = run.append(
            LEDGER_ARCHIVE, posts.where(is_expired).hint("rebalance", "rec_dt")
        )
        if not archived.isEmpty():
            run.replace(LEDGER, posts.where(~is_expired))


def compact(
    store: Store,
    tables: Iterable[Table] = STORED_TABLES,
    min_folders: int = 2,
    fully: bool = False,
) -> None:
    """Compact tables that have at least ``min_folders`` sibling folders in the same tier.

    Tiered compaction keeps both the folder count and write amplification logarithmic in the number
    of batches. With ``fully``, the entire table is rewritten, including data read in place, unless
    it is already fully compacted. Snapshots are always rewritten in full to drop superseded rows.

    Table contents are unchanged. Old folders stay on disk for readers still using them; see
    :meth:`Store.unused_folders`.
    """
    with store.run() as run:

        def compact_table(table: Table, folders: list[str]) -> None:
            if table in SNAPSHOT_TABLES:
                run.folders[table.name] = []
                run.load(table, read_current(store, table))
            else:
                run.merge(table, folders)

        select_folders = (
            _skip_if_compacted
            if fully
            else partial(_select_tier_to_compact, min_folders=min_folders)
        )
        pending = {
            table: select_folders(run.folders.get(table.name, [])) for table in tables
        }
        run_concurrently(
            store.spark,
            *[partial(compact_table, *item) for item in pending.items() if item[1]]
        )


def _select_tier_to_compact(folders: list[str], min_folders: int) -> list[str]:
    """Return the highest-tier folders among same-tier sibling groups of ``min_folders`` or more."""
    group_keys = {
        path: (tier(path), dirname(path)) for path in folders if tier(path) is not None
    }
    group_sizes = Counter(group_keys.values())
    candidates = [
        path for path, key in group_keys.items() if group_sizes[key] >= min_folders
    ]
    max_tier = max(map(tier, candidates), default=None)
    return [path for path in candidates if tier(path) == max_tier]


def _skip_if_compacted(folders: list[str]) -> list[str]:
    is_compacted = len(set(map(basename, folders))) == 1 and tier(folders[0])
    return [] if is_compacted else folders
