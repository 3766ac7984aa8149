import random
from collections import defaultdict

from pyspark.sql import functions as F

from tallywatch.llm import sharding
from tallywatch.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

RECORDS_SCHEMA = "source string, record_id bigint, n_bytes bigint"


def shard_records(records, n_shards, **options):
    sort_keys = [F.col("source"), F.col("record_id")]
    records_df = make_df(RECORDS_SCHEMA, records).repartition(3)
    return assign_shards(records_df, n_shards, sort_keys, F.col("n_bytes"), **options)


def collect_shards(sharded_df) -> dict[int, list[tuple]]:
    """Collect each shard's records in slot order, asserting that slots are contiguous."""
    shards = defaultdict(list)
    for *record, shard, slot in sorted(rows(sharded_df), key=lambda row: row[-2:]):
        assert slot == len(shards[shard])
        shards[shard].append(tuple(record))
    return shards


def generate_skewed_records():
    rng = random.Random(2)
    sources = rng.choices(["hot", "a", 'b"', "é", "z"], [8, 1, 1, 1, 1], k=3_000)
    return [
        (source, record_id, int(rng.paretovariate(1.5) * 100))
        for record_id, source in enumerate(sources)
    ]


def test_shards_are_sorted_and_within_one_record_of_mean_size():
    records = generate_skewed_records()
    shards = collect_shards(shard_records(records, 7))
    assert [record for shard in range(7) for record in shards[shard]] == sorted(records)
    sizes = [size for *_, size in records]
    for shard_rows in shards.values():
        assert abs(sum(size for *_, size in shard_rows) - sum(sizes) / 7) <= max(sizes)


def test_shard_assignment_is_independent_of_range_count():
    coarse_df, fine_df = (
        shard_records(generate_skewed_records(), 5, n_ranges=n_ranges)
        for n_ranges in (1, 300)
    )
    assert to_multiset(coarse_df) == to_multiset(fine_df)


def test_oversized_ranges_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_FAN_OUT", 8)
    size = F.when(F.col("id") < 2_000, 50).otherwise(1).cast("long").alias("size")
    keys_df = spark.range(20_000).select(F.struct("id", size).alias("key"))
    ranges = sharding._find_ranges(keys_df, 64)
    assert sum(ranges.n_rows) == 20_000
    assert (
        max(ranges.n_bytes) < sharding.MAX_RANGE_LOAD_FACTOR * sum(ranges.n_bytes) / 64
    )


def test_nulls_ties_and_a_huge_record_leave_no_shard_empty():
    records = [(None, None, None), (None, 1, 0), ("a", None, 5), ("b", 2, 10**12)]
    records += [("c", 3, 7)] * 4
    shards = collect_shards(shard_records(records, 6))
    assert sorted(shards) == list(range(6))
    assert [record for shard in range(6) for record in shards[shard]] == records


def test_handles_small_and_empty_inputs():
    records = [("a", 1, 1), ("b", 2, 900)]
    assert collect_shards(shard_records(records, 5)) == {0: records[:1], 1: records[1:]}
    assert collect_shards(shard_records(records, 1)) == {0: records}
    assert shard_records([], 5).isEmpty()


def test_written_shards_preserve_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents(["a", None, "", "b" * 10**6]))
    sharded_df = assign_shards(
        docs_df.withColumn("slot", F.lit("old")),
        2,
        [F.col("doc_id")],
        F.octet_length("text"),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_conflicting_columns_preserved(written_df)
    assignments = sorted(rows(written_df, "doc_id", "shard", "slot"))
    assert assignments == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0)]
