"""Document grouping and candidate pair generation for the similarity join.

Documents with identical shingle sets form a *node*. Nodes with the same size and prefix form a
*group*: prefix filters cannot distinguish them, so they are filtered together (Bouros, Ge and
Mamoulis, "Spatio-Textual Similarity Joins", 2012). A *posting* is one ``shingle`` of a group's
prefix, with its ``position`` and the group's set ``size``. ``n_private`` counts the preceding
shingles that occur in no potentially similar set. Each of the other preceding shingles sets one bit
in the 64-bit mask ``earlier``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.jaccard.shingles import REQUIRED_MATCHES, Similarity
from tallywatch.llm.rows import broadcast_if_small, with_lookup_column, anti_join
from tallywatch.operators.skew import skew_aware_join

# Each shingle has one leader group per size band. Sizes in a band are within this factor.
LEADER_BAND = 1.1
LEADER_MATCHES = 2


def assign_nodes_and_groups(profiles: DataFrame) -> DataFrame:
    """Assign each row a ``node`` and a ``group``, both identified by their minimum ``row`` id.

    Both are null for rows with an empty shingle set.
    """
    rows = profiles.where("size > 0").drop("prefix", "n_rare")
    assigned = rows
    for digest, name in (("set_digest", "node"), ("group_digest", "group")):
        assigned = skew_aware_join(
            assigned, rows.groupBy(digest).agg(F.min("row").alias(name)), [digest]
        )
    empty = profiles.where("size = 0").select("row", "key", "size")
    return assigned.drop("set_digest", "group_digest").unionByName(
        empty, allowMissingColumns=True
    )


def find_shared_postings(
    profiles: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the postings that can produce a candidate pair.

    Most postings are pruned because no other set of similar size has the shingle in its prefix.
    Potentially frequent shingles are kept without this check to avoid partition skew. Postings of
    multi-node groups are always kept, since their subgroups may need to be compared to each other.
    """
    non_heads = rows.where("row != group")
    heads = anti_join(
        profiles, F.col("row"), broadcast_if_small(non_heads.select("row"))
    )
    multi_node_groups = (
        non_heads.where("row = node").select("group", F.lit(True)).distinct()
    )
    always_keep = F.col("has_several_nodes") | F.col("own").isNotNull()

    size = F.col("size")
    by_size = Window.partitionBy("shingle", "own").orderBy("size")
    prev_in_range = F.lag(size).over(by_size) >= _min_partner_size(size, similarity)
    next_in_range = size >= _min_partner_size(F.lead(size).over(by_size), similarity)
    max_missing = size - _min_overlap(size, F.min(size).over(by_size), similarity)
    may_match = (prev_in_range | next_in_range) & (
        F.col("position") < max_missing + REQUIRED_MATCHES
    )

    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy("position")
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    min_matches = F.least(_min_partner_size(size, similarity), F.lit(REQUIRED_MATCHES))
    return (
        with_lookup_column(
            heads,
            F.col("row"),
            broadcast_if_small(multi_node_groups),
            "has_several_nodes",
        )
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumnRenamed("row", "group")
        .withColumn("own", F.when(F.col("position") >= F.col("n_rare"), F.col("group")))
        .withColumn("may_meet", may_match)
        .where(always_keep | F.col("may_meet"))
        .withColumn(
            "n_private", F.col("position") + 1 - F.row_number().over(running_window)
        )
        .withColumn("earlier", F.bit_or(bit).over(running_window))
        .withColumn("n_shared", F.count("*").over(group_window))
        .where(F.col("n_shared") >= min_matches)
        .select("shingle", "group", "size", "position", "n_private", "earlier")
    )


def leader_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each group with its shingles' leaders, giving a few likely matches ``a``, ``b``.

    The leader is the group with the shingle earliest in its prefix, so it has the fewest unique
    shingles. Among near-duplicates, that is the one closest to the original.
    """
    band = F.floor(F.log(LEADER_BAND, "size"))
    leaders = postings.groupBy("shingle", band).agg(F.min(_posting_struct()).alias("b"))
    matches = skew_aware_join(
        postings.select("shingle", _posting_struct().alias("a")),
        leaders,
        ["shingle"],
        "inner",
    )
    return _filter_candidate_pairs(
        matches.where(F.col("b") < F.col("a")), similarity, LEADER_MATCHES
    )


def find_cross_family_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all group pairs ``a``, ``b`` that differ in ``family`` and pass the filters.

    A shingle's largest family is never self-joined, which avoids quadratic cost for
    near-duplicates that are already linked.
    """
    largest_families = (
        postings.groupBy("shingle", "family")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "family"))["family"].alias("largest"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    shared = skew_aware_join(postings, largest_families, ["shingle"], "inner").select(
        "shingle", _posting_struct(), F.nullif("family", "largest")
    )
    minority = shared.toDF("shingle", "a", "family_a").where("family_a IS NOT NULL")
    matches = skew_aware_join(
        minority, shared.toDF("shingle", "b", "family_b"), ["shingle"], "inner"
    )
    unique_matches = matches.where("family_b IS NULL OR family_a < family_b")
    return _filter_candidate_pairs(unique_matches, similarity, REQUIRED_MATCHES)


def expand_group_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Expand group pairs into node pairs ``a`` < ``b`` that pass the bitmap filter."""
    members = nodes.select("group", F.struct("node", "size", "bitmap"))
    for side in ("a", "b"):
        pairs = skew_aware_join(
            pairs, members.toDF(side, f"member_{side}"), [side], "inner"
        )
    left, right = F.col("member_a"), F.col("member_b")
    bit_diffs = F.zip_with(
        left["bitmap"], right["bitmap"], lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    max_distance = (
        left["size"]
        + right["size"]
        - 2 * _min_overlap(left["size"], right["size"], similarity)
    )
    node_ids = left["node"], right["node"]
    return (
        pairs.where((F.col("a") != F.col("b")) | (left["node"] < right["node"]))
        .where(F.aggregate(bit_diffs, F.lit(0), lambda acc, n: acc + n) <= max_distance)
        .select(F.least(*node_ids).alias("a"), F.greatest(*node_ids).alias("b"))
    )


def _posting_struct() -> Column:
    return F.struct("position", "n_private", "size", "group", "earlier")


def _min_partner_size(size: Column, similarity: Similarity) -> Column:
    """Return the minimum size of a set that can be similar to one of the given size."""
    return _ceil_div(
        size.cast("long") * similarity.ratio.numerator, similarity.ratio.denominator
    )


def _min_overlap(size: Column, other_size: Column, similarity: Similarity) -> Column:
    """Return the minimum overlap for sets of these sizes to reach the similarity threshold."""
    ratio = similarity.ratio
    total_size = size.cast("long") + other_size
    return _ceil_div(total_size * ratio.numerator, ratio.numerator + ratio.denominator)


def _ceil_div(numerator: Column, denominator: int) -> Column:
    return F.call_function("div", numerator + (denominator - 1), F.lit(denominator))


def _filter_candidate_pairs(
    matches: DataFrame, similarity: Similarity, min_matches: int
) -> DataFrame:
    """Return the group pairs with enough posting matches that pass the positional filter.

    Similar sets share at least ``overlap`` shingles, so at most ``size - overlap`` of the shingles
    preceding a shared one can be missing from the other set.
    """
    overlap = _min_overlap(F.col("a.size"), F.col("b.size"), similarity)

    def within_bounds(posting: Column, other: Column) -> Column:
        max_missing = posting["size"] - overlap
        min_missing = posting["n_private"] + F.bit_count(
            posting["earlier"].bitwiseAND(F.bitwise_not(other["earlier"]))
        )
        return (posting["position"] < max_missing + REQUIRED_MATCHES) & (
            min_missing <= max_missing
        )

    return (
        matches.where(
            within_bounds(F.col("a"), F.col("b"))
            & within_bounds(F.col("b"), F.col("a"))
        )
        .groupBy(
            F.least("a.group", "b.group").alias("a"),
            F.greatest("a.group", "b.group").alias("b"),
            F.least(overlap, F.lit(min_matches)).alias("needed"),
        )
        .count()
        .where("count >= needed")
        .select("a", "b")
    )
