"""Skew-aware joins and window operations that stay parallel when one key dominates the data.

One sheet may be polled far more often than all others, and one territory appears in nearly every
sheet. A plain window or join on such a key would send all of its rows to a single task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.clock import epoch_hour
from tallywatch.sources.scratch import checkpoint_rows

# Number of consecutive polls per window partition when detecting runs.
RUN_BLOCK_SIZE = 4_096

MAX_BROADCAST_ROWS = 1_000_000

# Hot keys are detected by hashing keys into KEY_HASH_BUCKETS buckets. A bucket is hot if its row
# count exceeds twice the mean by more than HOT_EXCESS.
KEY_HASH_BUCKETS = 4_096
HOT_EXCESS = 10_000


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` so that adaptive query execution (AQE) can split a hot key.

    Spark skips skew-join optimization when one side is an aggregate on the join keys, or when the
    next step reuses the join's partitioning. Adding a hash of the keys as an extra join key forces
    dedicated shuffles, which avoids both cases. A lookup under the broadcast threshold is still
    broadcast. Only an inner join may broadcast ``rows`` instead, whose size can be underestimated
    if the data compresses well.
    """
    key_hash = F.hash(*keys)
    return (
        rows.withColumn("_route", key_hash)
        .join(lookup.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def broadcast_if_few_rows(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow lookup if ``n_rows``, an upper bound on its size, is within the limit."""
    return F.broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup


class Neighbour(NamedTuple):
    """A lag or lead of ``value``. Column ``edge`` flags rows whose neighbour is in another hour."""

    value: Column
    shift: Callable[[Column], Column]
    edge: str


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over all preceding rows, whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: Column) -> Neighbour:
    return Neighbour(value, F.lag, "_first")


def following(value: Column) -> Neighbour:
    return Neighbour(value, F.lead, "_last")


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over the preceding non-null values.

    For a struct that starts with the sort columns, this is the latest preceding value.
    """
    return RunningAggregate(value, F.max, F.greatest)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **terms: Neighbour | RunningAggregate,
) -> DataFrame:
    """Add window columns per key, sorted by ``order``, which must start with a timestamp.

    Equivalent to a window partitioned by ``keys``, without sending a whole key to one task. Terms
    are first computed within each hour. A second window over each hour's first and last rows
    carries values across hour boundaries. Finally, for running aggregates, the carried value is
    propagated from each hour's first row to the rest of that hour.
    """
    neighbours = {
        name: term for name, term in terms.items() if isinstance(term, Neighbour)
    }
    running_aggs = {
        name: term for name, term in terms.items() if isinstance(term, RunningAggregate)
    }
    preceding_frame = (Window.unboundedPreceding, -1)

    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order)
    hourly = rows.withColumn("_hour", epoch_hour(order[0])).withColumns(
        {
            "_no": F.row_number().over(hour_window),
            "_first": F.lag("_hour").over(hour_window).isNull(),
            "_last": F.lead("_hour").over(hour_window).isNull(),
        }
        | {
            name: term.shift(term.value).over(hour_window)
            for name, term in neighbours.items()
        }
        | {
            name: agg.aggregate(agg.value).over(
                hour_window.rowsBetween(*preceding_frame)
            )
            for name, agg in running_aggs.items()
        }
    )

    # Interior rows go to separate per-hour partitions and pass through unchanged.
    interior_hour = F.when(~F.col("_first") & ~F.col("_last"), F.col("_hour"))
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy("_hour", "_no")
    with_carry = hourly.withColumn("_inside", interior_hour).withColumns(
        {
            name: F.when(
                F.col(term.edge), term.shift(term.value).over(boundary_window)
            ).otherwise(F.col(name))
            for name, term in neighbours.items()
        }
        | {
            f"_carry_{name}": agg.aggregate(
                F.when(F.col("_last"), agg.merge(F.col(name), agg.value))
            ).over(boundary_window.rowsBetween(*preceding_frame))
            for name, agg in running_aggs.items()
        }
    )

    carry_window = Window.partitionBy(*keys, "_hour").orderBy("_no")
    return with_carry.select(
        *rows.columns,
        *neighbours,
        *[
            agg.merge(F.col(name), F.first(f"_carry_{name}").over(carry_window)).alias(
                name
            )
            for name, agg in running_aggs.items()
        ],
    )


def scan_in_one(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **terms: Neighbour
) -> DataFrame:
    """Add lag and lead columns like :func:`scan`, using a single window for non-skewed keys."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: term.shift(term.value).over(window) for name, term in terms.items()}
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Callable], DataFrame],
) -> DataFrame:
    """Apply a per-key transformation to data in which nearly all keys have only a few rows.

    ``transform`` takes a DataFrame and a scan function. Non-skewed keys are repartitioned up front
    so that none of its steps shuffles them again. Only hot keys incur the cost of :func:`scan`.
    """
    key_bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASH_BUCKETS))
    bucket_sizes = dict(rows.groupBy(key_bucket).count().collect())
    hot_threshold = 2 * sum(bucket_sizes.values()) / KEY_HASH_BUCKETS + HOT_EXCESS
    is_hot = key_bucket.isin(
        [bucket for bucket, size in bucket_sizes.items() if size > hot_threshold]
    )
    non_skewed = transform(rows.where(~is_hot).repartition(*keys), scan_in_one)
    return non_skewed.unionByName(transform(rows.where(is_hot), scan))


def sequence_polls(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based ``poll_no`` and the ``next_poll_ts`` to each key's polls.

    ``polls`` must have one row per key and ``poll_ts``.
    """
    return scan(
        polls,
        keys,
        ["poll_ts"],
        poll_no=sum_before(F.lit(1)),
        next_poll_ts=following(F.col("poll_ts")),
    ).withColumn("poll_no", F.coalesce("poll_no", F.lit(0)))


def find_consecutive_poll_runs(
    rows: DataFrame, keys: Sequence[str], block_size: int = RUN_BLOCK_SIZE
) -> DataFrame:
    """Find the maximal runs of consecutive polls in which each key is present (gaps and islands).

    ``rows`` has one row per key and poll, with the columns from :func:`sequence_polls`. Each run
    has ``n_polls`` and spans ``valid_from`` to ``valid_to``, the next poll's timestamp, if any.

    Runs are first detected within blocks of polls. Only those that touch a block boundary, at most
    two per block, are shuffled to a shared partition for their key and merged.
    """
    with_block = rows.withColumn("_block", F.floor(F.col("poll_no") / block_size))
    block_window = Window.partitionBy(*keys, "_block").orderBy("poll_no")
    partial_runs = (
        with_block.withColumn(
            "_piece", F.col("poll_no") - F.row_number().over(block_window)
        )
        .groupBy(*keys, "_block", "_piece")
        .agg(
            F.min("poll_no").alias("_first"),
            F.count("*").alias("n_polls"),
            F.min("poll_ts").alias("valid_from"),
            F.max_by("next_poll_ts", "poll_no").alias("valid_to"),
        )
    )
    start = F.col("_first")
    end_exclusive = F.col("_first") + F.col("n_polls")
    is_interior = (start % block_size != 0) & (end_exclusive % block_size != 0)
    merge_window = Window.partitionBy(*keys, "_alone").orderBy("_first")
    return (
        partial_runs.withColumn("_alone", F.when(is_interior, start))
        .withColumn("_run", end_exclusive - F.sum("n_polls").over(merge_window))
        .groupBy(*keys, "_alone", "_run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "_first").alias("valid_to"),
            F.sum("n_polls").alias("n_polls"),
        )
        .drop("_alone", "_run")
    )


def add_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number in the given order, per key or globally if ``keys`` is empty.

    Rows are range-partitioned and sorted, which may split a key, or even tied rows, across
    partitions. Each partition is then offset by the number of preceding rows. Without keys, the
    result remains sorted.
    """
    partitioned = checkpoint_rows(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_at").alias("_last"))
        .select(*keys, "_range", (cumulative_count - F.col("_last")).alias("_offset"))
    )
    if not keys:
        # Safe to broadcast: one row per partition, regardless of table size.
        offsets = F.broadcast(offsets)
    return partitioned.join(offsets, [*keys, "_range"], "left").select(
        *rows.columns, (F.col("_at") + F.col("_offset")).alias(name)
    )


def lower_median(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's ``n_values``, exact lower ``median`` and its frequency ``n_at_median``.

    ``histogram`` has one row per key and ``value``, with frequency ``n``. Values are counted in
    logarithmic buckets about 5% wide, at most a few thousand for a decimal column. Only the bucket
    containing the median is then sorted.
    """
    double_value = F.col("value").cast("double")
    bucketed = histogram.withColumn(
        "_band", F.floor(F.signum(double_value) * F.log1p(F.abs(double_value)) * 20)
    )
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("n").over(key_window.orderBy("_band")) - F.col("n")
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_values", F.sum("n").over(key_window))
        .withColumn("_rank", F.floor((F.col("n_values") + 1) / 2) - preceding_count)
        .where(F.col("_rank").between(1, F.col("n")))
        .drop("n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*keys, "_band").orderBy("value")
    )
    return (
        bucketed.join(median_buckets, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .where(
            F.col("_rank").between(
                F.col("_reached") - F.col("n") + 1, F.col("_reached")
            )
        )
        .select(
            *keys,
            "n_values",
            F.col("value").alias("median"),
            F.col("n").alias("n_at_median"),
        )
    )
