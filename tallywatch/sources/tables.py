"""Read and validate input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.schemas import Table
from tallywatch.sources import files


class SchemaError(ValueError):
    """Raised when rows do not conform to the target table's schema."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return files.exists(spark, table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer prunes it from any plan."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table.schema
    ]
    return spark.range(1).select(*columns).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    Without ``files_per_batch``, each micro-batch reads all files added since the previous one.
    """
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        path = f"{data_dir}/{{{table.name}.parquet}}"
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def require_schema(rows: DataFrame, table: Table) -> None:
    """Raise :class:`SchemaError` unless the column names and types exactly match the table's."""
    expected = {field.name: field.dataType.simpleString() for field in table.schema}
    actual = dict(rows.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'missing')}, expected {expected.get(name, 'no such column')}"
        for name in sorted(expected.keys() | actual.keys())
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")


def require_filled(rows: DataFrame, columns: Sequence[str], name: str) -> None:
    """Raise :class:`SchemaError` if any of the columns contains a null.

    On Parquet the predicate is pushed down to the scan, which uses the footers' null counts.
    """
    has_null = reduce(or_, [F.col(column).isNull() for column in columns])
    invalid_row = rows.select(*columns).where(has_null).first()
    if invalid_row is not None:
        null_cols = [column for column in columns if invalid_row[column] is None]
        raise SchemaError(f"{name}: null in not-null column {', '.join(null_cols)}")
