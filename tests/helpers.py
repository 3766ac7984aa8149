"""Helpers for building small test tables and comparing results."""

import itertools
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tallywatch.plans.snapshots import read_current
from tallywatch.queries.sql import statement
from tallywatch.schemas import STORED_TABLES, Table
from tallywatch.session import overridden
from tallywatch.sources import files
from tallywatch.sources.store import Run, Store

TODAY = date(2024, 3, 17)

_file_mtimes = itertools.count(int(datetime.now().timestamp()) - 100_000)


def utc_timestamp(time_str: str, day: date = TODAY) -> datetime:
    return datetime.combine(day, time.fromisoformat(time_str), UTC)


def make_daily_poll(poll_ts, labels, *lines, sheet=1, landed_ts=None):
    """Build the grid rows of a daily poll. Each line is a territory followed by its counts."""
    cells = [
        ["title"],
        [],
        [],
        ["", "Territory", *labels],
        *[["", *line] for line in lines],
    ]
    return [
        (sheet, poll_ts, n, row, landed_ts or poll_ts) for n, row in enumerate(cells)
    ]


def make_home_line(territory, *measures):
    cells = {2: territory, **dict(zip((4, 8, 13, 17, 21, 24), measures))}
    return [cells.get(position, "") for position in range(max(cells) + 1)]


def make_home_poll(poll_ts, *lines, sheet=1):
    return [
        (sheet, poll_ts, n, row, poll_ts)
        for n, row in enumerate([["title"], [], [], *lines])
    ]


def make_arrow_table(table: Table | str, records) -> pa.Table:
    schema = (Table("test", table) if isinstance(table, str) else table).schema
    columns = {}
    for position, field in enumerate(schema):
        arrow_type = to_arrow_type(field.dataType)
        column = [row[position] for row in records]
        if pa.types.is_decimal(arrow_type):
            column = [
                None if value is None else Decimal(str(value)) for value in column
            ]
        columns[field.name] = pa.array(column, arrow_type)
    return pa.table(columns)


def make_df(table: Table | str, records) -> DataFrame:
    """Create a DataFrame from tuples, taking the schema from a Table or a DDL string."""
    return SparkSession.active().createDataFrame(make_arrow_table(table, list(records)))


def write_tables(base_dir, tables) -> str:
    """Atomically write one Parquet file per table directory, with strictly increasing mtimes."""
    for table, records in tables.items():
        mtime = next(_file_mtimes)
        path = Path(base_dir) / f"{table.name}.parquet" / f"{mtime}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(make_arrow_table(table, records), temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(path)
    return str(base_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if columns:
        result = result.select(list(columns))
    if isinstance(result, DataFrame):
        result = result.toArrow()
    records = zip(*[column.to_pylist() for column in result.columns])
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in records
    ]


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result as a multiset of tuples."""
    return Counter(rows(result, *columns))


@cache
def _get_database(data_dir: str):
    database = duckdb.connect()
    database.execute("SET GLOBAL TimeZone = 'UTC'")
    database.execute("SET threads = 2")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        database.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')")
    return database


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with _get_database(data_dir).cursor() as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the named SQL query, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(statement(query_name), data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [column for column in actual.column_names if column not in float_cols]
    assert to_multiset(actual, *exact_cols) == to_multiset(expected, *exact_cols)
    for column in float_cols:
        actual_by_key, expected_by_key = (
            {
                row[1:]: row[0]
                for row in rows(table, column, *exact_cols)
                if row[0] is not None
            }
            for table in (actual, expected)
        )
        assert actual_by_key == pytest.approx(expected_by_key, rel=1e-9)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    n_rows: int
    n_bytes: int


@contextmanager
def recorded_shuffles():
    """Record shuffle metrics for each Parquet write, with auto-broadcast joins and AQE disabled."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, *args, **options):
        nodes = [writer._df._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
        for node in nodes:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName() == "Exchange":
                get_metric = node.metrics().apply
                sizes = (
                    get_metric("shuffleRecordsWritten").value(),
                    get_metric("dataSize").value(),
                )
                shuffles.append(ShuffleMetrics(set(node.schema().fieldNames()), *sizes))
        original_write(writer, *args, **options)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with (
        overridden(SparkSession.active(), settings),
        mock.patch.object(DataFrameWriter, "parquet", measure_and_write),
    ):
        yield shuffles


def collect_tables(store: Store, tables=STORED_TABLES) -> dict[str, Counter]:
    """Collect the current rows of each table that has data, keyed by table name."""
    written_tables = [table for table in tables if store.index().folders(table)]
    return {
        table.name: to_multiset(read_current(store, table)) for table in written_tables
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before(doomed: Table):
    """Simulate a job crash just before it writes to the given table."""
    original_write = Run._write

    def write_or_fail(run, table, *args, **options):
        if table == doomed:
            raise Stopped
        return original_write(run, table, *args, **options)

    with mock.patch.object(Run, "_write", write_or_fail):
        yield


@contextmanager
def stopped_after_publishing():
    """Simulate a job crash just after its writes become visible."""
    original_publish = files.publish_text

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise Stopped

    with mock.patch.object(files, "publish_text", publish_and_fail):
        yield
