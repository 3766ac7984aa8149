"""Range-partition ordered records into equal-sized shards using sampled split keys.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again.
Ranges fill the shards in order, and a range that crosses a shard boundary is split at the nearest
record. Sampling therefore affects load balance across tasks, but never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from tallywatch.llm.rows import unused_column_name
from tallywatch.sources.scratch import materialized

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 32

# A range is oversized once it reaches this multiple of the target size.
MAX_RANGE_LOAD_FACTOR = 2

# Maximum subranges per range in one pass, which bounds the sample that a single task sorts.
MAX_FAN_OUT = 1_024
MAX_PASSES = 6


@dataclass(frozen=True)
class _Ranges:
    """JSON-encoded split keys (``splitters``), with the row and byte counts of each range."""

    splitters: frozenset[str]
    key_type: DataType
    n_rows: list[int]
    n_bytes: list[int]

    @classmethod
    def measure(cls, keys: DataFrame, splitters: frozenset[str]) -> "_Ranges":
        zeros = [0] * (len(splitters) + 1)
        ranges = cls(splitters, keys.schema["key"].dataType, list(zeros), list(zeros))
        sizes = keys.groupBy(ranges.of(F.col("key"))).agg(
            F.count("*"), F.sum("key.size")
        )
        for range_id, n_rows, n_bytes in sizes.collect():
            ranges.n_rows[range_id], ranges.n_bytes[range_id] = n_rows, n_bytes
        return ranges

    def of(self, key: Column) -> Column:
        return _bisect_right(sorted(self.splitters), key, self.key_type)


def assign_shards(
    records: DataFrame,
    n_shards: int,
    order: Sequence[Column],
    size: Column,
    n_ranges: int | None = None,
) -> DataFrame:
    """Assign each record a ``shard`` and a consecutive ``slot`` in it by ``order``, both 0-based.

    No shard's size differs from the mean by more than the largest record, and no shard is empty
    unless there are fewer records than shards. Records are shuffled once into about ``n_ranges``
    ranges (by default a few per shuffle partition); only per-range statistics are collected.

    End ``order`` with an id so that a hot key can be split across tasks. Nulls sort first. Ties,
    including duplicate rows, get adjacent slots, smallest record first. A size that is null or less
    than 1 counts as 1. Existing ``shard`` and ``slot`` columns are overwritten, and all others are
    preserved. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    n_tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(
        *[part.alias(f"part_{i}") for i, part in enumerate(order)],
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
    )
    with materialized(records.select(key.alias("key"))) as keys:
        ranges = _find_ranges(keys, n_ranges or RANGES_PER_TASK * n_tasks)
        start_rows = _find_shard_start_rows(keys, ranges, n_shards)

    key_column, range_column, row_column = (
        unused_column_name(records, name) for name in ("key", "range", "row")
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_column).orderBy(key_column)) - 1
    )
    return (
        records.withColumn(key_column, key)
        .withColumn(range_column, ranges.of(F.col(key_column)))
        .withColumn(
            row_column, _prefix_sum_at(ranges.n_rows, range_column) + index_in_range
        )
        .withColumn("shard", _bisect_right(start_rows[1:], F.col(row_column)))
        .withColumn(
            "slot", F.col(row_column) - F.get(_array_literal(start_rows), "shard")
        )
        .drop(key_column, range_column, row_column)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_ranges(keys: DataFrame, n_ranges: int) -> _Ranges:
    """Starting from one range, split oversized ranges until none remain or none can be split."""
    ranges = _Ranges.measure(keys, frozenset())
    target = max(ranges.n_bytes[0] / n_ranges, 1)
    for _ in range(MAX_PASSES):
        fan_outs = [
            (
                min(round(n_bytes / target), MAX_FAN_OUT)
                if n_bytes >= MAX_RANGE_LOAD_FACTOR * target
                else 1
            )
            for n_bytes in ranges.n_bytes
        ]
        fan_outs = [max(min(pair), 1) for pair in zip(fan_outs, ranges.n_rows)]
        split_keys = (
            _sample_split_keys(keys, ranges, fan_outs)
            if max(fan_outs) > 1
            else frozenset()
        )
        if split_keys <= ranges.splitters:
            break
        ranges = _Ranges.measure(keys, ranges.splitters | split_keys)
    return ranges


def _sample_split_keys(
    keys: DataFrame, ranges: _Ranges, fan_outs: list[int]
) -> frozenset[str]:
    """Choose keys from a size-weighted sample that split range ``i`` into ``fan_outs[i]`` parts."""
    size = F.col("key.size")
    n_parts = F.get(_array_literal(fan_outs), "range")
    bytes_per_sample = F.get(_array_literal(ranges.n_bytes), "range") / (
        n_parts * SAMPLES_PER_RANGE
    )
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(len(fan_outs))), F.lit(1 << 53)) / (
        1 << 53
    )
    sample = (
        keys.withColumn("range", ranges.of(F.col("key")))
        .where((n_parts > 1) & (uniform_hash * bytes_per_sample < size))
        .groupBy("range", "key")
        .agg(F.sum(F.greatest(size, bytes_per_sample)).alias("weight"))
    )
    range_window = Window.partitionBy("range")
    preceding_weight = F.sum("weight").over(range_window.orderBy("key")) - F.col(
        "weight"
    )
    quantiles = (
        sample.withColumn(
            "part",
            F.floor(preceding_weight / F.sum("weight").over(range_window) * n_parts),
        )
        .where("part > 0")
        .groupBy("range", "part")
        .agg(F.to_json(F.min("key")).alias("splitter"))
    )
    return frozenset(row.splitter for row in quantiles.collect())


def _find_shard_start_rows(
    keys: DataFrame, ranges: _Ranges, n_shards: int
) -> list[int]:
    """Return each shard's first row index. Records are assigned by their midpoint byte offset."""
    n_rows = sum(ranges.n_rows)
    n_bytes = sum(ranges.n_bytes)
    byte_boundaries = [n_bytes * shard // n_shards for shard in range(1, n_shards)]
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = _prefix_sum_at(ranges.n_bytes, "range") + F.sum("key.size").over(
        running_window
    )
    counts = dict(
        keys.withColumn("range", ranges.of(F.col("key")))
        .withColumn("middle", end_offset - F.ceil(F.col("key.size") / 2))
        .groupBy(_bisect_right(byte_boundaries, F.col("middle")))
        .count()
        .collect()
    )
    start_rows = [0]
    for ideal_start in accumulate(
        counts.get(shard, 0) for shard in range(n_shards - 1)
    ):
        max_start = n_rows - (n_shards - len(start_rows))
        start_rows.append(max(start_rows[-1] + 1, min(ideal_start, max_start)))
    return start_rows


def _array_literal(values: Sequence[int | str], kind: DataType = LongType()) -> Column:
    """Build an array of numbers or JSON values from one literal, so long arrays plan cheaply."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), ArrayType(kind))


def _prefix_sum_at(counts: Sequence[int], index_column: str) -> Column:
    return F.get(_array_literal(list(accumulate(counts, initial=0))), index_column)


def _bisect_right(
    bounds: Sequence[int | str], value: Column, kind: DataType = LongType()
) -> Column:
    """Count the bounds less than or equal to ``value``, using binary search."""
    sorted_bounds = F.sort_array(_array_literal(bounds, kind))
    steps = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda n, step: F.when(
            F.get(sorted_bounds, n + step - 1) <= value, n + step
        ).otherwise(n),
    )
