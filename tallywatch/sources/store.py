"""Versioned storage for the monitor's tables, backed by plain Parquet folders.

Each job run writes to its own folders, ``<table>/write=<id>``, and commits by publishing one small
index file that lists the folders of every table. Readers use the latest index, so commits are
atomic: a job can be stopped at any point and safely restarted.

Nothing is overwritten. A long-running job deletes superseded folders and indexes once they fall out
of retention, but only those it wrote itself. A store supports a single writer at a time.
"""

import json
import logging
import re
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.schemas import SHEET_BUCKET, Table
from tallywatch.sources import files
from tallywatch.sources.scope import Scope, sheet_bucket
from tallywatch.sources.scratch import materialized, new_scratch_path
from tallywatch.sources.tables import empty_table, require_schema

log = logging.getLogger(__name__)

# An index stays readable until this many newer versions have been committed.
RETAINED_VERSIONS = 60

# Messages and lines of counts compress much better with zstd than with Spark's default codec.
COMPRESSION = "zstd"


class Index(NamedTuple):
    """A committed state of a store: its version number and each table's folders.

    Folders are relative to the store root, so the store can be moved. External data uses a URI.
    """

    version: int
    tables: dict[str, list[str]]

    def folders(self, table: Table) -> list[str]:
        return self.tables.get(table.name, [])


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, kept_versions: int = RETAINED_VERSIONS
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._kept_versions = kept_versions
        self._made_here: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def index(self) -> Index:
        """Return the latest committed index."""
        path = files.last_glob_match(self.spark, f"{self.root}/_index/*.json")
        return (
            Index(**json.loads(files.read_text(self.spark, path)))
            if path
            else Index(0, {})
        )

    def has(self, table: Table) -> bool:
        return table.name in self.index().tables

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed rows. A table that was never written reads as empty."""
        return self.read_folders(table, self.index().folders(table))

    def written_since(self, base_index: Index, table: Table) -> DataFrame:
        """Read the rows of a table that were appended or rewritten since ``base_index``."""
        new_folders = set(self.index().folders(table)) - set(base_index.folders(table))
        return self.read_folders(table, sorted(new_folders))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)

        def read(paths: list[str], **options: str) -> DataFrame:
            reader = self.spark.read.schema(table.schema).options(**options)
            return reader.parquet(*paths).select(*table.columns)

        partitioned, unpartitioned = [], []
        for folder in folders:
            is_managed = folder.startswith(f"{table.name}/")
            path_group = (
                partitioned if is_managed and folder.count("/") > 1 else unpartitioned
            )
            path_group.append(f"{self.root}/{folder}" if is_managed else folder)
        dfs = [read(unpartitioned)] if unpartitioned else []
        dfs += (
            [read(partitioned, basePath=f"{self.root}/{table.name}")]
            if partitioned
            else []
        )
        return reduce(DataFrame.union, dfs)

    def written_folders(
        self, table: Table, partition_cols: Sequence[str], write_id: str = "*"
    ) -> list[str]:
        """List a table's folders, committed or not, for one write or (by default) all writes."""
        segments = [
            table.name,
            *[f"{column}=*" for column in partition_cols],
            f"write={write_id}",
        ]
        paths = files.glob_paths(self.spark, "/".join([self.root, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]

    def unused_folders(self, table: Table) -> list[str]:
        """List a table's folders that were superseded or never committed.

        They may be deleted once no job is writing and no reader still uses an older index.
        """
        layouts = {table.partition_by, table.partition_by + table.spread_by}
        written = {
            path for layout in layouts for path in self.written_folders(table, layout)
        }
        unused = written - set(self.index().folders(table))
        return [f"{self.root}/{folder}" for folder in sorted(unused)]

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_progress/{stream_name}"

    @contextmanager
    def run(self, sheets_of: DataFrame | None = None) -> Iterator["Run"]:
        """Open a transaction that commits its writes atomically, unless the block raises.

        If ``sheets_of`` is given, the run must only touch the sheets and polls in those rows.
        """
        base_index = self.index()
        with ExitStack() as exit_stack:
            run = Run(self, base_index, sheets_of, exit_stack)
            yield run
        if run.folders != base_index.tables:
            self._made_here.update(run.written)
            self._publish(base_index, run.folders)

    def _publish(self, base_index: Index, tables: dict[str, list[str]]) -> None:
        index = Index(base_index.version + 1, tables)
        path = f"{self.root}/{_index_file(index)}"
        if self.index().version != base_index.version:
            raise FileExistsError(path)
        draft_path = f"{self.root}/_index/{uuid.uuid4().hex}.draft"
        files.publish_text(
            self.spark, path, json.dumps(index._asdict(), indent=1), draft_path
        )
        changed = [
            name for name in tables if tables[name] != base_index.tables.get(name)
        ]
        log.info(
            "published version %d of %s: %s",
            index.version,
            self.root,
            ", ".join(changed),
        )
        self._made_here.add(_index_file(index))
        self._expire(_referenced_paths(base_index) - _referenced_paths(index))

    def _expire(self, superseded: set[str]) -> None:
        self._superseded.append(superseded & self._made_here)
        self._made_here -= superseded
        while len(self._superseded) > self._kept_versions:
            for path in self._superseded.popleft():
                files.delete_owned_path(self.spark, f"{self.root}/{path}")


class Run:
    """One job's uncommitted writes. Different tables may be written from different threads."""

    def __init__(
        self,
        store: Store,
        base_index: Index,
        sheets_of: DataFrame | None,
        exit_stack: ExitStack,
    ) -> None:
        self.spark = store.spark
        self.folders = dict(base_index.tables)
        self.written: list[str] = []
        self._store = store
        self._published = base_index
        self._cleanup = exit_stack
        self._scope = Scope()
        if sheets_of is not None and any(base_index.tables.values()):
            self._scope = Scope.of(sheets_of.drop("rec_dt"))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in scratch space that is deleted when the run ends."""
        return self._cleanup.enter_context(materialized(df, COMPRESSION))

    def stored(self, table: Table, like: DataFrame | None = None) -> DataFrame:
        """Read a table's committed rows. Sheets outside this run's scope may be filtered out.

        If ``like`` is given, its sheets and dates define the scope instead. Out-of-scope
        partitions are pruned before file listing.
        """
        folders = self._published.folders(table)
        scope = self._scope if like is None or not folders else Scope.of(like)
        selected = [
            folder for folder in folders if tier(folder) is None or scope.covers(folder)
        ]
        return scope.narrow(
            self._store.read_folders(table, selected), ["sheet_id", "rec_dt"]
        )

    def whole(self, table: Table) -> DataFrame:
        """Read all of a table's committed rows, ignoring this run's scope."""
        return self._store.read_folders(table, self._published.folders(table))

    def has_stored(self, table: Table) -> bool:
        return bool(self._published.folders(table))

    def added(self, table: Table) -> DataFrame:
        """Read the rows this run has written to a table so far."""
        new_folders = set(self.folders.get(table.name, [])) - set(
            self._published.folders(table)
        )
        return self._store.read_folders(table, sorted(new_folders))

    def create(self, table: Table, external_paths: Sequence[str] = ()) -> None:
        """Create a table if it does not exist, optionally registering external Parquet data."""
        self.folders.setdefault(
            table.name, [files.qualify_path(self.spark, p) for p in external_paths]
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        written = self._write(table, df, level=0)
        self.folders[table.name] = [*self.folders.get(table.name, []), *written]
        return self._store.read_folders(table, written)

    def append_unseen(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append only the rows whose key is not already committed. See :meth:`unseen`."""
        return self.append(table, self.unseen(table, df, key_cols))

    def unseen(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Anti-join rows from this run's polls against committed keys. Null keys never match."""
        existing_df = self._scope.narrow(self.whole(table), list(key_cols))
        return df.join(existing_df.select(*key_cols).distinct(), list(key_cols), "anti")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's contents and return the new rows, read back from storage."""
        self.folders[table.name] = []
        return self.append(table, df)

    def load(self, table: Table, df: DataFrame, level: int = 1) -> None:
        """Bulk load rows, partitioned and rebalanced into as few files as their size allows."""
        written = self._write(table, df, level)
        self.folders[table.name] = [*self.folders.get(table.name, []), *written]

    def merge(self, table: Table, folders: Sequence[str]) -> None:
        """Compact folders by rewriting them with :meth:`load`, one tier above their highest."""
        replaced = set(folders)
        self.folders[table.name] = [
            path for path in self.folders[table.name] if path not in replaced
        ]
        level = max(tier(folder) or 0 for folder in folders) + 1
        self.load(table, self._store.read_folders(table, folders), level)

    def _write(self, table: Table, df: DataFrame, level: int) -> list[str]:
        df = df.select(*table.columns)
        require_schema(df, table)
        df = df.withColumns(
            {name: _require_not_null(table, name) for name in table.required}
        )
        partition_cols = table.partition_by + (table.spread_by if level else ())
        if SHEET_BUCKET in partition_cols:
            df = df.withColumn(SHEET_BUCKET, sheet_bucket())
        if level:
            df = df.hint("rebalance", *partition_cols)
        # Sorting by these columns enables data skipping for runs that read few dates or sheets.
        sort_cols = [
            name for name in (*table.spread_by, "sheet_id") if name in table.columns
        ]
        write_id = f"tier{level}-{uuid.uuid4().hex}"
        (
            df.withColumn("write", F.lit(write_id))
            .sortWithinPartitions(*partition_cols, "write", *sort_cols)
            .write.partitionBy(*partition_cols, "write")
            .parquet(
                f"{self._store.root}/{table.name}",
                mode="append",
                compression=COMPRESSION,
            )
        )
        written = self._store.written_folders(table, partition_cols, write_id)
        self.written.extend(written)
        return written


def tier(folder: str) -> int | None:
    """Return a folder's compaction tier, or None for external data."""
    match = re.fullmatch(r"[^:]+/write=tier([0-9]+)-[0-9a-f]+", folder)
    return int(match[1]) if match else None


def _index_file(index: Index) -> str:
    return f"_index/{index.version:012d}.json"


def _referenced_paths(index: Index) -> set[str]:
    return {_index_file(index)}.union(*index.tables.values())


def _require_not_null(table: Table, column: str) -> Column:
    return F.coalesce(
        column, F.raise_error(f"{table.name}: null in not-null column {column}")
    )
