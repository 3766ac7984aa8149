"""Detect copied sheets, which are not independent sources and cause duplicate alerts.

A sheet's *entries* are its distinct (date, territory, value) tuples with a positive value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.components import connected_components
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import DAILY_HISTORY_KEY, SHEET_KEY
from tallywatch.sources.scratch import materialize

ENTRY_COLUMNS = ("rec_dt", "rec_territory", "rec_value")

# Each MinHash band yields one bucket per key length. Short keys catch nearly every similar pair;
# long keys keep buckets small when thousands of sheets share their most frequent rows.
BANDS = 48
HASHES_PER_BAND = 8
BUCKET_LENGTHS = (3, 5, HASHES_PER_BAND)

# Approximate standard error of the 1-bit MinHash similarity estimate.
ESTIMATE_ERROR = 0.05

# Size of each sheet's bitmap in 64-bit words. Each entry sets one bit.
BITMAP_WORDS = 16


def get_distinct_entries(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("rec_value") > 0).select(*DAILY_HISTORY_KEY).distinct()


def find_mirror_pairs(
    snapshot: DataFrame, max_frequency: int = 20, min_shared: int = 10
) -> DataFrame:
    """Return sheet pairs (``a`` < ``b``) that share at least ``min_shared`` rare entries.

    The shared entries must also make up at least half of each sheet's rare entries. An entry is
    rare if it appears in at most ``max_frequency`` sheets; frequent entries are not evidence of
    copying. Frequencies are counted before sheet IDs are collected, and entries are grouped by
    their set of sheets before pairing, so the number of pairs grows linearly with the data.
    """
    entries = get_distinct_entries(snapshot)
    frequent_entries = (
        entries.groupBy(*ENTRY_COLUMNS).count().where(F.col("count") > max_frequency)
    )
    sheet_sets = materialize(
        skew_aware_join(entries, frequent_entries, ENTRY_COLUMNS, "anti")
        .groupBy(*ENTRY_COLUMNS)
        .agg(F.sort_array(F.collect_list("sheet_id")).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("n_entries"))
    )
    members = sheet_sets.select("*", F.posexplode("holders").alias("place", "a"))
    rare_counts = members.groupBy("a").agg(F.sum("n_entries").alias("n_rare_a"))
    subsequent_sheet_ids = F.slice("holders", F.col("place") + 2, max_frequency)
    shared_counts = (
        members.select("a", "n_entries", F.explode(subsequent_sheet_ids).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n_entries").alias("n_shared"))
        .where(F.col("n_shared") >= min_shared)
    )
    return (
        skew_aware_join(
            skew_aware_join(shared_counts, rare_counts, ["a"]),
            rare_counts.toDF("b", "n_rare_b"),
            ["b"],
        )
        .where(2 * F.col("n_shared") >= F.greatest("n_rare_a", "n_rare_b"))
        .select("a", "b")
    )


def cluster_mirrors(snapshot: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each sheet's connected component ID (lowest sheet ID), component size and degree."""
    edges = materialize(edges)
    components = connected_components(edges).toDF("sheet_id", "group_id")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("sheet_id"))
    degrees = endpoints.groupBy("sheet_id").count()
    component_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("n_sheets")
    )
    members = (
        snapshot.select("sheet_id")
        .distinct()
        .join(components, "sheet_id", "left")
        .join(degrees, "sheet_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "sheet_id"))
    )
    return skew_aware_join(members, component_sizes, ["group_id"]).select(
        "sheet_id",
        "group_id",
        F.coalesce("n_sheets", F.lit(1)).alias("n_sheets"),
        F.coalesce("count", F.lit(0)).alias("n_links"),
    )


def find_near_duplicates(
    snapshot: DataFrame, min_similarity: float = 0.5, full_recall_threshold: float = 0.6
) -> DataFrame:
    """Return sheets whose entries have Jaccard similarity >= ``min_similarity`` with another's.

    Every sheet with a match at or above ``full_recall_threshold`` is found, and the reported
    similarity is exact. A cheap MinHash LSH pass runs first. Since one match per sheet is enough,
    it compares each sheet only with the lowest and highest sheet IDs in its buckets. Sheets that
    remain unmatched then go through prefix filtering, which has no false negatives.
    """
    entries = materialize(get_distinct_entries(snapshot.repartition(*SHEET_KEY)))
    signatures = materialize(_compute_minhash_signatures(entries))
    lsh_candidates = _filter_by_estimated_similarity(
        _find_lsh_candidates(signatures), signatures, min_similarity
    )
    lsh_matches = materialize(
        _verify_candidates(lsh_candidates, entries, min_similarity)
    )
    prefix_candidates = _find_prefix_candidates(
        entries, lsh_matches, full_recall_threshold, min_similarity
    )
    return (
        lsh_matches.union(
            _verify_candidates(prefix_candidates, entries, min_similarity)
        )
        .groupBy("sheet_id")
        .agg(F.max(F.struct("similarity", "other_id")).alias("best"))
        .select(
            "sheet_id", F.col("best.other_id").alias("similar_id"), "best.similarity"
        )
    )


def _verify_candidates(
    candidates: DataFrame, entries: DataFrame, min_similarity: float
) -> DataFrame:
    """Score each pair once and return those that meet ``min_similarity``, in both directions."""
    pairs = materialize(
        candidates.select(
            F.least("sheet_id", "other_id").alias("sheet_id"),
            F.greatest("sheet_id", "other_id").alias("other_id"),
            (F.col("n_entries") + F.col("n_other")).alias("n_both"),
        ).distinct()
    )
    n_shared = F.col("count")
    similarity = n_shared / (F.col("n_both") - n_shared)
    other_entries = entries.withColumnRenamed("sheet_id", "other_id")
    directed_pairs = F.array(
        F.struct("sheet_id", "other_id"),
        F.struct(
            F.col("other_id").alias("sheet_id"), F.col("sheet_id").alias("other_id")
        ),
    )
    return (
        skew_aware_join(
            skew_aware_join(entries, pairs, SHEET_KEY, "inner"),
            other_entries,
            ["other_id", *ENTRY_COLUMNS],
            "semi",
        )
        .groupBy(*pairs.columns)
        .count()
        .where(similarity >= min_similarity)
        .select(F.inline(directed_pairs), similarity.alias("similarity"))
    )


def _find_prefix_candidates(
    entries: DataFrame, matches: DataFrame, threshold: float, min_similarity: float
) -> DataFrame:
    """Pair each sheet not in ``matches`` with every sheet whose similarity may reach ``threshold``.

    Uses prefix filtering: with entries sorted by ascending frequency, two similar sheets must share
    an entry in their prefixes, so frequent entries rarely generate candidates. Sheets with
    identical entries are deduplicated to one representative.

    Chance prefix matches still grow quadratically with the number of sheets. A bitmap filter prunes
    them inside the join, before any pair is shuffled: each differing bit implies an entry that only
    one of the two sheets has, and too many of those rule out ``min_similarity``.
    """

    def is_in_prefix(
        position_col: str, size_col: str, required_overlap: Column
    ) -> Column:
        # The tolerance prevents rounding errors from dropping a pair exactly at the threshold.
        return F.col(size_col) - F.col(position_col) + 1 >= required_overlap - 1e-6

    entry_hashes = entries.select("sheet_id", F.xxhash64(*ENTRY_COLUMNS).alias("entry"))
    distinct_sheets = (
        entry_hashes.groupBy("sheet_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.bit_xor("entry").alias("fingerprint"),
            _build_bitmap(F.col("entry")).alias("bitmap"),
        )
        .groupBy("n_entries", "fingerprint", "bitmap")
        .agg(F.min("sheet_id").alias("sheet_id"))
        .join(
            matches.groupBy("sheet_id").agg(F.count("*").alias("n_partners")),
            "sheet_id",
            "left",
        )
    )
    shared_entries = skew_aware_join(
        entry_hashes,
        entry_hashes.groupBy("entry").count().where("count > 1"),
        ["entry"],
        "inner",
    )
    # Entries unique to one sheet are excluded but would sort first, so count from the end.
    frequency_desc_window = Window.partitionBy("sheet_id").orderBy(
        F.desc("count"), F.desc("entry")
    )
    prefixes = materialize(
        shared_entries.withColumn(
            "from_end", F.row_number().over(frequency_desc_window)
        )
        .join(distinct_sheets, "sheet_id")
        .withColumn("position", F.col("n_entries") - F.col("from_end") + 1)
        .where(is_in_prefix("position", "n_entries", threshold * F.col("n_entries")))
        .select("entry", "sheet_id", "n_entries", "position", "bitmap", "n_partners")
    )
    unmatched_prefixes = prefixes.where(F.col("n_partners").isNull())
    other_prefixes = prefixes.drop("n_partners").toDF(
        "entry", "other_id", "n_other", "other_position", "other_bitmap"
    )
    combined_size = F.col("n_entries") + F.col("n_other")
    min_overlap = threshold / (1 + threshold) * combined_size
    max_overlap = (
        combined_size - _hamming_distance("bitmap", "other_bitmap", BITMAP_WORDS)
    ) / 2
    return (
        skew_aware_join(unmatched_prefixes, other_prefixes, ["entry"], "inner")
        .where(F.col("sheet_id") != F.col("other_id"))
        .where(is_in_prefix("position", "n_entries", min_overlap))
        .where(is_in_prefix("other_position", "n_other", min_overlap))
        .where(
            max_overlap >= min_similarity / (1 + min_similarity) * combined_size - 1e-6
        )
        .select("sheet_id", "other_id", "n_entries", "n_other")
    )


def _build_bitmap(entry: Column) -> Column:
    word = F.pmod(F.shiftright(entry, 6), F.lit(BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), entry.bitwiseAND(63).cast("int")
    )
    return F.array(
        *[F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(BITMAP_WORDS)]
    )


def _hamming_distance(left_col: str, right_col: str, n_words: int) -> Column:
    return sum(
        F.bit_count(F.col(left_col)[i].bitwiseXOR(F.col(right_col)[i]))
        for i in range(n_words)
    )


def _compute_minhash_signatures(entries: DataFrame) -> DataFrame:
    """Return ``n_entries``, a fixed number of LSH ``buckets`` and a 1-bit signature per sheet."""
    hash_cols = [f"hash_{i}" for i in range(HASHES_PER_BAND)]
    low_bits = [
        F.call_function("shiftleft", F.col(name).bitwiseAND(1), "band")
        for name in hash_cols
    ]
    buckets = F.array(*[F.xxhash64(*hash_cols[:length]) for length in BUCKET_LENGTHS])
    return (
        entries.select("sheet_id", F.xxhash64(*ENTRY_COLUMNS).alias("entry"))
        .repartition(*SHEET_KEY)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .withColumn("seed", F.xxhash64("entry", "band"))
        .groupBy("sheet_id", "band")
        .agg(
            F.count("*").alias("n_entries"),
            *[
                F.min(F.xxhash64("seed", F.lit(i))).alias(name)
                for i, name in enumerate(hash_cols)
            ],
        )
        .groupBy("sheet_id", "n_entries")
        .agg(
            F.flatten(F.collect_list(buckets)).alias("buckets"),
            F.array(*map(F.bit_or, low_bits)).alias("bits"),
        )
    )


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    bucket_members = signatures.select("sheet_id", F.explode("buckets").alias("bucket"))
    bucket_bounds = (
        bucket_members.groupBy("bucket")
        .agg(F.min("sheet_id").alias("first_id"), F.max("sheet_id").alias("last_id"))
        .where(F.col("first_id") < F.col("last_id"))
    )
    return (
        skew_aware_join(bucket_members, bucket_bounds, ["bucket"])
        .select("sheet_id", F.explode(F.array("first_id", "last_id")).alias("other_id"))
        .where(F.col("sheet_id") != F.col("other_id"))
        .distinct()
    )


def _filter_by_estimated_similarity(
    pairs: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    left_signatures = signatures.select("sheet_id", "n_entries", "bits")
    right_signatures = left_signatures.toDF("other_id", "n_other", "other_bits")
    n_differing_bits = _hamming_distance("bits", "other_bits", HASHES_PER_BAND)
    # When two MinHash values differ, their low bits differ with probability 1/2.
    estimated_similarity = 1 - 2 * n_differing_bits / (BANDS * HASHES_PER_BAND)
    return (
        skew_aware_join(
            skew_aware_join(pairs, left_signatures, SHEET_KEY),
            right_signatures,
            ["other_id"],
        )
        .where(estimated_similarity >= min_similarity - ESTIMATE_ERROR)
        .drop("bits", "other_bits")
    )
