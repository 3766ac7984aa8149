"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallywatch.queries import estimates
from tallywatch.queries.sql import statement
from tallywatch.reports import sketches
from tallywatch.schemas import DAILY_HISTORY, DAILY_SNAPSHOT, DAILY_HISTORY_KEY, LEDGER
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_table, read_tables
from tests.helpers import TODAY, utc_timestamp, to_multiset, make_df, rows, run_sql


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_finds_frequent_names(result_df, ledger_df):
    exact_counts = Counter(name for (name,) in rows(ledger_df, "rec_territory"))
    estimated_counts = {
        name: (n_posts, n_total) for name, n_posts, n_total in rows(result_df)
    }
    frequency_threshold = 0.005 * exact_counts.total()
    assert {
        name for name, n in exact_counts.items() if n >= frequency_threshold
    } <= set(estimated_counts)
    for name, (n_posts, n_total) in estimated_counts.items():
        assert n_total == exact_counts.total()
        assert exact_counts[name] >= 0.004 * n_total
        assert abs(n_posts - exact_counts[name]) <= 0.001 * n_total


def test_approx_history_size_is_within_tolerance(spark, data_dir):
    facts_by_day = defaultdict(list)
    normalized = run_sql(statement("normalize_daily"), data_dir)
    for poll_ts, *fact in rows(normalized, "poll_ts", *DAILY_HISTORY_KEY):
        facts_by_day[poll_ts.date()].append(tuple(fact))
    actual = sorted(rows(estimates.approx_history_size(spark, data_dir)))
    seen_facts = set()
    assert [row[:2] for row in actual] == sorted(
        (day, len(facts)) for day, facts in facts_by_day.items()
    )
    for day, _, daily_distinct, cumulative_distinct in actual:
        seen_facts.update(facts_by_day[day])
        assert daily_distinct == pytest.approx(len(set(facts_by_day[day])), rel=0.03)
        assert cumulative_distinct == pytest.approx(len(seen_facts), rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    counts_df = read_table(spark, data_dir, DAILY_HISTORY).where("rec_value > 0")
    values_by_day = defaultdict(list)
    for day, value in sorted(rows(counts_df, "rec_dt", "rec_value")):
        values_by_day[day].append(value)
    actual = sorted(rows(estimates.approx_count_quantiles(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (day, p) for day in values_by_day for p in (50, 90, 99)
    ]
    for day, percentile, n, estimate in actual:
        values = values_by_day[day]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile + 1) * n / 100 + 1
        assert bisect_right(values, estimate) >= (percentile - 1) * n / 100 - 1


def test_quantiles_preserve_decimal_precision():
    history_df = make_df(
        DAILY_HISTORY, [(1, utc_timestamp("09:00"), 1, TODAY, "Avia", 10**30 + 1)]
    )
    assert to_multiset(sketches.estimate_count_quantiles(history_df), "estimate") == {
        (10**30 + 1,): 3
    }


def test_frequent_territories(spark, data_dir):
    ledger_df = read_table(spark, data_dir, LEDGER)
    assert_finds_frequent_names(
        estimates.frequent_territories(spark, data_dir), ledger_df
    )


def test_frequent_territories_when_sketch_exceeds_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "NAME_SHARDS", 1)
    bucket = F.col("id") % 1_000
    repeated_name = (
        F.when(bucket < 300, "hot")
        .when(bucket < 305, "warm")
        .when(bucket < 308, "cool")
    )
    territory = repeated_name.otherwise(F.col("id").cast("string")).alias(
        "rec_territory"
    )
    ledger_df = spark.range(200_000, numPartitions=4).select(territory)
    assert_finds_frequent_names(
        sketches.find_frequent_territories(ledger_df), ledger_df
    )


def test_history_prefilter_has_no_false_negatives(spark, data_dir):
    snapshot_keys, history_keys = (
        set(rows(df.where("rec_value IS NOT NULL"), *DAILY_HISTORY_KEY))
        for df in read_tables(spark, data_dir, DAILY_SNAPSHOT, DAILY_HISTORY)
    )
    result_df = estimates.history_prefilter(spark, data_dir)
    matched_keys = set(rows(result_df.where("maybe_seen"), *DAILY_HISTORY_KEY))
    assert to_multiset(
        result_df.where("maybe_seen IS NOT NULL"), *DAILY_HISTORY_KEY
    ) == Counter(snapshot_keys)
    assert snapshot_keys & history_keys <= matched_keys
    assert (
        len(matched_keys - history_keys) <= 0.02 * len(snapshot_keys - history_keys) + 1
    )


def test_bloom_filter_is_compact_and_grows_incrementally(spark):
    def make_keys_df(start, end):
        return (
            spark.range(start, end)
            .select(
                F.lit(1), F.lit(TODAY), F.lit("Avia"), F.col("id").cast("decimal(38,6)")
            )
            .toDF(*DAILY_HISTORY_KEY)
        )

    bloom_df = materialize(sketches.build_history_bloom_filter(make_keys_df(0, 30_000)))
    assert bloom_df.agg(F.sum(F.bit_length("bits"))).first()[0] <= 11 * 30_000
    for start, end in ((30_000, 32_000), (32_000, 85_000)):
        increment_df = sketches.build_history_bloom_filter(
            make_keys_df(start, end), bloom_df
        )
        bloom_df = bloom_df.union(materialize(increment_df))
    assert set(rows(bloom_df, "n_blocks")) == {(10,), (20,)}
    matched_df = sketches.maybe_seen(make_keys_df(0, 135_000), bloom_df).where(
        "maybe_seen"
    )
    match_counts = dict(
        matched_df.groupBy(F.col("rec_value") < 85_000).count().collect()
    )
    assert match_counts[True] == 85_000 and match_counts[False] <= 0.015 * 50_000
