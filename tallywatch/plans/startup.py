"""Startup: ensure that the five state tables exist, and import existing state."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.cells import total
from tallywatch.plans.snapshots import read_current
from tallywatch.schemas import STATE_TABLES, Table
from tallywatch.session import run_concurrently
from tallywatch.sources.store import Store
from tallywatch.sources.tables import (
    has_table,
    require_filled,
    require_schema,
    table_path,
)


def create_tables(store: Store, state_dir: str | None = None) -> Store:
    """Create any missing state tables, leaving existing ones unchanged.

    If ``state_dir`` contains a table of the same name, the new table is initialized from it. Its
    files are read in place and never modified, so importing a large history copies no data.
    """
    source_paths = state_paths(store.spark, state_dir) if state_dir else {}
    with store.run() as run:
        for table in STATE_TABLES:
            run.create(table, [source_paths[table]] if table in source_paths else [])
    return store


def load_tables(store: Store, state: Mapping[Table, DataFrame]) -> Store:
    """Create any missing state tables and load each with a validated copy of its ``state`` rows.

    Schema or not-null violations raise an error before anything is written.
    """
    missing = {table: rows for table, rows in state.items() if not store.has(table)}
    for table, rows in missing.items():
        require_schema(rows, table)
    run_concurrently(
        store.spark,
        *[
            partial(require_filled, rows, t.required, t.name)
            for t, rows in missing.items()
        ],
    )
    with store.run() as run:
        for table in STATE_TABLES:
            run.create(table)
        run_concurrently(
            store.spark, *[partial(run.load, t, rows) for t, rows in missing.items()]
        )
    return store


def state_paths(spark: SparkSession, state_dir: str) -> dict[Table, str]:
    """Return the path of each state table present in ``state_dir``."""
    existing_tables = [
        table for table in STATE_TABLES if has_table(spark, state_dir, table)
    ]
    return {table: table_path(state_dir, table) for table in existing_tables}


def read_state(spark: SparkSession, state_dir: str) -> dict[Table, DataFrame]:
    """Read the state tables in ``state_dir`` with inferred schemas, for :func:`load_tables`."""
    paths = state_paths(spark, state_dir)
    return {table: spark.read.parquet(path) for table, path in paths.items()}


def summarize_state_tables(store: Store) -> DataFrame:
    """Summarize each state table per sheet, to reconcile imported state with its source."""

    def select_summary_columns(table: Table) -> DataFrame:
        timestamp_col = "ts" if "ts" in table.columns else "poll_ts"
        value_col = "rec_value" if "rec_value" in table.columns else "cases"
        return read_current(store, table).select(
            F.lit(table.name).alias("table_name"),
            "sheet_id",
            "rec_territory",
            F.col(timestamp_col).alias("stamp"),
            F.col(value_col).alias("value"),
        )

    return (
        reduce(DataFrame.unionByName, map(select_summary_columns, STATE_TABLES))
        .groupBy("table_name", "sheet_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("rec_territory").alias("n_territories"),
            F.max("stamp").alias("newest_ts"),
            total("value").alias("value_sum"),
        )
    )
