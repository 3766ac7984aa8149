"""Approximate reports that use small, mergeable sketches to avoid full-table shuffles."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.daily import DailyPolls
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import DAILY_HISTORY_KEY

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# A frequent-items sketch of this size has a count error below 0.03% of its input rows.
MAX_TRACKED_NAMES = 10_000
NAME_SHARDS = 64

# Each Bloom filter block is one Spark bitmap. A full first layer has a 0.8% false positive rate;
# each later layer uses more bits per tuple to keep the combined rate below 1.5%.
BLOCK_BITS = 32_768
BLOOM_HASH_COUNT = 7
INITIAL_BITS_PER_TUPLE = 10
EXTRA_BITS_PER_LAYER = 2


def estimate_history_growth(polls: DailyPolls) -> DataFrame:
    """Return each poll day's fact count and its estimated daily and cumulative distinct tuples."""
    cumulative_window = Window.orderBy("day")
    # The unpartitioned window runs over only one sketch per day.
    return (
        polls.cells()
        .select(
            "poll_day",
            F.size("shown_at").alias("n"),
            F.xxhash64(*DAILY_HISTORY_KEY).alias("tuple"),
        )
        .groupBy(F.col("poll_day").alias("day"))
        .agg(
            F.sum("n").alias("n_facts"),
            F.hll_sketch_agg("tuple", HLL_BUCKET_BITS).alias("sketch"),
        )
        .select(
            "day",
            "n_facts",
            F.hll_sketch_estimate("sketch").alias("day_tuples"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("tuples_so_far"),
        )
    )


def estimate_count_quantiles(
    daily_history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each date's positive counts across all sheets.

    The sketch uses floating point, so each estimate is joined back to an exact stored value.
    """
    counts = daily_history.where(F.col("rec_value") > 0).select(
        "rec_dt", "rec_value", F.col("rec_value").cast("double").alias("roughly")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        counts.groupBy("rec_dt")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("roughly", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "rec_dt", "n_values", F.posexplode("quantiles").alias("place", "roughly")
        )
        .withColumn("percent", F.lit(list(percentiles))[F.col("place")])
    )
    return (
        skew_aware_join(counts, estimates, ["rec_dt", "roughly"], "inner")
        .groupBy("rec_dt", "percent", "n_values")
        .agg(F.min("rec_value").alias("estimate"))
    )


def find_frequent_territories(
    ledger: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find territories with an estimated share of posts of at least ``min_share``, in one pass.

    Names are hash-partitioned across several sketches to avoid merging in a single task.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("rec_territory"),
        F.lit(int(1 / min_share) + 1),
        F.lit(MAX_TRACKED_NAMES),
    )
    # The unpartitioned window runs over only one row per sketch.
    return (
        ledger.groupBy(F.pmod(F.xxhash64("rec_territory"), F.lit(NAME_SHARDS)))
        .agg(top_k.alias("top"), F.count("*").alias("n_rows"))
        .select("top", F.sum("n_rows").over(Window.partitionBy()).alias("n_all"))
        .select(F.inline("top"), "n_all")
        .toDF("rec_territory", "n_posts", "n_all")
        .where(F.col("n_posts") >= min_share * F.col("n_all"))
    )


def build_history_bloom_filter(
    daily_history: DataFrame, bloom_filter: DataFrame | None = None
) -> DataFrame:
    """Build a Bloom filter of history tuples, or the rows to append to an existing ``bloom_filter``.

    All bits for a tuple fall in one block, so the filter is built with an aggregation and probed
    with a join, and never has to fit on one machine. Blocks form layers identified by ``n_blocks``.
    New tuples go into the last layer until it is full, then into a new one at least twice as large.
    """
    tuples = daily_history.where(F.col("rec_value").isNotNull())
    n_new = tuples.count()
    tuples_per_layer = (
        {} if bloom_filter is None else _count_tuples_per_layer(bloom_filter)
    )

    def count_required_blocks(n_tuples: int, layer_idx: int) -> int:
        bits_per_tuple = INITIAL_BITS_PER_TUPLE + EXTRA_BITS_PER_LAYER * layer_idx
        return max(math.ceil(n_tuples * bits_per_tuple / BLOCK_BITS), 1)

    n_blocks = max(tuples_per_layer, default=0)
    if (
        count_required_blocks(
            tuples_per_layer.get(n_blocks, 0) + n_new, len(tuples_per_layer) - 1
        )
        > n_blocks
    ):
        n_blocks = max(
            2 * n_blocks, count_required_blocks(n_new, len(tuples_per_layer))
        )
    return (
        tuples.select(
            _block(n_blocks).alias("block"),
            F.explode(F.array(*_bloom_bit_positions())).alias("bit"),
        )
        .groupBy(F.lit(n_blocks).cast("bigint").alias("n_blocks"), "block")
        .agg(
            F.floor(F.count("*") / BLOOM_HASH_COUNT).alias("n_tuples"),
            F.bitmap_construct_agg("bit").alias("bits"),
        )
    )


def maybe_seen(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter for each distinct tuple. A false ``maybe_seen`` means definitely new."""

    def is_bit_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, 1)), 16, 10)
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")).eqNullSafe(1)

    tuples = (
        df.where(F.col("rec_value").isNotNull()).select(*DAILY_HISTORY_KEY).distinct()
    )
    probed = tuples.withColumn("maybe_seen", F.lit(False))
    for n_blocks in _count_tuples_per_layer(bloom_filter):
        layer = bloom_filter.where(F.col("n_blocks") == n_blocks)
        blocks = layer.groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
        might_contain = F.col("maybe_seen") | reduce(
            and_, map(is_bit_set, _bloom_bit_positions())
        )
        probed = skew_aware_join(
            probed.withColumn("block", _block(n_blocks)), blocks, ["block"]
        ).select(*DAILY_HISTORY_KEY, might_contain.alias("maybe_seen"))
    return probed


def _count_tuples_per_layer(bloom_filter: DataFrame) -> dict[int, int]:
    return dict(bloom_filter.groupBy("n_blocks").sum("n_tuples").collect())


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*DAILY_HISTORY_KEY), F.lit(n_blocks))


def _bloom_bit_positions() -> list[Column]:
    key_hash = F.xxhash64(*DAILY_HISTORY_KEY)
    return [
        F.pmod(F.xxhash64(key_hash, F.lit(seed)), F.lit(BLOCK_BITS))
        for seed in range(BLOOM_HASH_COUNT)
    ]
