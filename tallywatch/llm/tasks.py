"""Helpers for running Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallywatch.session import get_unset_settings
from tallywatch.sources.shipping import ship_code

# Maximum input size converted to Python objects at a time.
SLICE_BYTES = 1 << 20

# By default an Arrow batch holds 10,000 full texts. Executors and their Python workers each keep
# several off-heap copies of it, and retain that memory after the task ends.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured."""
    ship_code(spark)
    for name, value in get_unset_settings(spark, _BATCH_SETTINGS).items():
        spark.conf.set(name, value)


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES``; a larger row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            half = len(batch) // 2
            yield from slice_batches([batch.slice(0, half), batch.slice(half)])
        elif len(batch):
            yield batch


def apply_batch_udf(
    column: Column,
    return_ddl: str,
    make_converter: Callable[[], Callable[[list], list]],
) -> Column:
    """Apply a Python batch function to a column as an Arrow UDF.

    Each task calls ``make_converter`` once to get a function that maps a list of values to a list
    of results.
    """
    prepare_workers(SparkSession.active())
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def convert_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = make_converter()
        for values in slice_batches(batches):
            yield pa.array(convert(values.to_pylist()), arrow_type)

    return convert_values(column)
