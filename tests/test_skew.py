"""Test skew-aware joins and windows against their standard equivalents on data with one hot key."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallywatch.operators import skew
from tallywatch.operators.components import connected_components
from tallywatch.queries import alerts, timelines
from tallywatch.schemas import DECIMAL_TYPE
from tallywatch.session import overridden
from tests.helpers import utc_timestamp, to_multiset, make_df, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def random_skewed_key(rng):
    return rng.choice([0, rng.randrange(20)])


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    ids_df = spark.range(200_000, numPartitions=8)
    facts_df = ids_df.select(key.alias("key"), F.xxhash64("id").alias("x"))
    with overridden(spark, SKEW_JOIN_CONF):
        joined_df = skew.skew_aware_join(
            facts_df, facts_df.groupBy("key").agg(F.max("x").alias("top")), ["key"]
        )
        counts_df = joined_df.groupBy("key", F.col("x") < F.col("top")).count()
        assert sum(row["count"] for row in counts_df.collect()) == 200_000
        assert "skew=true" in get_executed_plan(counts_df)


def test_scan_matches_standard_window_functions():
    rng = random.Random(1)
    timestamps = [
        utc_timestamp("00:00") + timedelta(minutes=20 * n) for n in range(200)
    ]
    events_df = make_df(
        "key int, ts timestamp, id int, x bigint",
        [
            (
                random_skewed_key(rng),
                rng.choice(timestamps),
                n,
                rng.choice([None, -n, n]),
            )
            for n in range(900)
        ],
    )
    x = F.col("x")
    window = Window.partitionBy("key").orderBy("ts", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = [F.lag(x).over(window), F.lead(x).over(window)]
    window_cols += [F.max(x).over(preceding_window), F.sum(x).over(preceding_window)]
    scan_specs = [
        skew.previous(x),
        skew.following(x),
        skew.max_before(x),
        skew.sum_before(x),
    ]
    result_df = skew.scan(
        events_df, ["key"], ["ts", "id"], **dict(zip("abcd", scan_specs))
    )
    assert to_multiset(result_df) == to_multiset(events_df.select("*", *window_cols))


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
def test_consecutive_runs_are_merged_across_blocks(block_size):
    rng = random.Random(2)
    values = [
        x for _ in range(60) for x in rng.choice("abc") * rng.choice([1, 2, 4, 11])
    ]
    timestamps = [
        utc_timestamp("00:00") + timedelta(minutes=7 * n) for n in range(len(values))
    ]
    expected, start = [], 0
    for x, run in groupby(values):
        end = start + len(list(run))
        expected.append((x, timestamps[start], [*timestamps, None][end], end - start))
        start = end
    polls_df = make_df(
        "key int, poll_ts timestamp, x string",
        zip([0] * len(values), timestamps, values),
    )
    runs_df = skew.find_consecutive_poll_runs(
        skew.sequence_polls(polls_df, ["key"]), ["x"], block_size
    )
    assert to_multiset(runs_df) == Counter(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_add_row_number_matches_window_row_number(keys):
    rng = random.Random(3)
    records = [
        (random_skewed_key(rng), rng.choice([None, 7, 7, rng.randrange(50)]))
        for _ in range(2_000)
    ]
    df = make_df("key int, x int", records)
    order_by = [F.asc_nulls_last("x"), "key"]
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert to_multiset(skew.add_row_number(df, "n", order_by, keys)) == to_multiset(
        expected_df
    )


def test_medians_are_exact():
    rng, values_by_key = random.Random(4), {}
    for _ in range(1_500):
        value = rng.choice(
            [0, -3, 1_000 + rng.randrange(9) / 4, rng.randrange(10**12), 10**30]
        )
        values_by_key.setdefault(random_skewed_key(rng), []).append(value)
    values_by_key |= {20: [5], 21: [2, 1]}
    histogram = [
        (key, *item)
        for key, values in values_by_key.items()
        for item in Counter(values).items()
    ]
    medians_df = skew.lower_median(
        make_df(f"key int, value {DECIMAL_TYPE}, n bigint", histogram), ["key"]
    )
    expected_medians = {
        key: statistics.median_low(values) for key, values in values_by_key.items()
    }
    assert to_multiset(medians_df) == Counter(
        (key, len(values), expected_medians[key], values.count(expected_medians[key]))
        for key, values in values_by_key.items()
    )


def test_connected_components_of_chain_star_and_cycle_graphs():
    chain = random.Random(5).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(900, n) for n in range(500, 900)]]
    edges += [(301, 302), (302, 303), (303, 301), (301, 302), (400, 400)]
    components = {0: range(1, 200), 500: range(501, 901), 301: [302, 303]}
    expected = {node: root for root, nodes in components.items() for node in nodes}
    assert to_multiset(connected_components(make_df("a int, b int", edges))) == Counter(
        expected.items()
    )


def test_date_filter_is_pushed_down_to_ledger_scan(spark, small_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        changes_df = alerts.detect_changes(spark, small_dir)
        changes_df.collect()
        assert "GreaterThanOrEqual(rec_dt," in get_executed_plan(changes_df)


def test_top_territories_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(timelines.top_territories(spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_backtest_scans_grid_cells_once(spark, small_dir):
    result_df = alerts.rule_backtest(spark, small_dir)
    result_df.collect()
    plan_lines = (
        get_executed_plan(result_df).partition("== Initial Plan ==")[0].splitlines()
    )
    assert sum("FileScan" in line and "cells#" in line for line in plan_lines) == 1
