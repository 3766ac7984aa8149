"""Export stored tables for users and downstream tools."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import plain_decimal
from tallywatch.operators.skew import skew_aware_join, add_row_number
from tallywatch.plans.snapshots import read_current
from tallywatch.schemas import (
    CELL_KEY,
    DAILY_HISTORY_KEY,
    SERIES_KEY,
    SHEET_KEY,
    STATE_TABLES,
    Table,
)
from tallywatch.sources.store import Store
from tallywatch.sources.tables import table_path


def export_tables(
    store: Store, data_dir: str, tables: Iterable[Table] = STATE_TABLES
) -> None:
    """Write a store's current tables to ``<table>.parquet`` directories, which must not exist."""
    for table in tables:
        read_current(store, table).write.parquet(table_path(data_dir, table))


def export_sorted(snapshot: DataFrame, output_dir: str) -> DataFrame:
    """Write the sorted snapshot to a new directory and read it back.

    Rows are sorted by date, territory, sheet and value, both within files and across files in
    filename order. ``position`` is the one-based row number.
    """
    sort_cols = ["rec_dt", "rec_territory", "sheet_id", F.asc_nulls_last("rec_value")]
    numbered = add_row_number(
        snapshot.select(*DAILY_HISTORY_KEY), "position", sort_cols
    )
    rows = numbered.select("position", *DAILY_HISTORY_KEY)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def pivot_to_matrix(snapshot: DataFrame) -> DataFrame:
    """Pivot each sheet to wide format: a header at ``line`` 0, then territories sorted by name.

    Duplicate rows are summed, and a sum that overflows is left blank. ``cells`` holds one entry per
    date in the sheet, so its length is bounded by the date range.
    """
    cell_totals = snapshot.groupBy(*CELL_KEY).agg(
        plain_decimal(F.try_sum("rec_value")).alias("text")
    )
    territories = cell_totals.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("rec_dt", "text"))).alias("texts")
    )
    dates = snapshot.groupBy("sheet_id").agg(
        F.sort_array(F.collect_set("rec_dt")).alias("dates")
    )
    cell_values = F.transform(
        "dates", lambda date: F.coalesce(F.col("texts")[date], F.lit(""))
    )

    headers = dates.select(
        "sheet_id",
        F.lit(0).alias("line"),
        F.array_prepend(F.col("dates").cast("array<string>"), "Territory").alias(
            "cells"
        ),
    )
    data_rows = skew_aware_join(
        add_row_number(territories, "line", ["rec_territory"], SHEET_KEY),
        dates,
        SHEET_KEY,
    ).select(
        "sheet_id",
        F.col("line").cast("int"),
        F.array_prepend(cell_values, F.col("rec_territory")).alias("cells"),
    )
    return headers.unionByName(data_rows)


def write_matrix_csv(matrix: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`pivot_to_matrix` to a new directory as RFC 4180 CSV.

    Each record starts with ``sheet_id`` and ``line``. Sheets differ in width, which Spark's CSV
    writer does not support, so records are built as text. Every cell is quoted to preserve commas,
    quotes, newlines and leading or trailing spaces.
    """

    def quote_cell(cell: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )

    keys = [F.col(key).cast("string") for key in ("sheet_id", "line")]
    matrix.select(F.concat_ws(",", *keys, F.transform("cells", quote_cell))).write.text(
        output_dir
    )
