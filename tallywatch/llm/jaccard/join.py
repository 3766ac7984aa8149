"""Grouped prefix join: filter group pairs, expand them into node pairs, and verify those.

Each row is compared on its own text, even if its id is null or duplicated. Null ids sort last when
choosing a cluster's minimum id. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.jaccard import groups
from tallywatch.llm.jaccard.shingles import Similarity, compare_sets, build_profiles
from tallywatch.llm.rows import (
    semi_join,
    broadcast_if_small,
    anti_join,
    empty_if_null,
    row_key,
)
from tallywatch.operators.components import connected_components
from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize, materialized


def similarity_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its cluster.

    Clusters are the exact connected components of the similarity graph. Pairs already known to
    share a cluster are not compared, so cost is roughly linear in the number of near-duplicates of
    one original. Only a text just below the threshold is paired with many members of a cluster, and
    the bitmap filter prunes most of those pairs.
    """
    return _cluster_documents(documents, similarity, id_column, text_column).select(
        F.col("key.id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_copies(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row with the minimum id per cluster.

    Rows without words are all kept.
    """
    rows = _cluster_documents(documents, similarity, id_column, text_column).where(
        "size > 0"
    )
    affected = materialize(
        rows.groupBy("key", "first").count().where("key != first OR count > 1")
    )
    key = row_key(id_column, text_column)
    unaffected = anti_join(documents, key, broadcast_if_small(affected.select("key")))
    duplicate_keys = affected.where("key = first").select("key")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicate_rows = semi_join(documents, key, broadcast_if_small(duplicate_keys))
    return unaffected.union(duplicate_rows.dropDuplicates([id_column, text_column]))


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each row's id and ``representative``.

    A set's representative is the minimum id among rows with that set. Each pair has representatives
    ``a`` and ``b``, intersection size ``n_common`` and union size ``n_either``. The number of pairs
    is quadratic in the size of a near-duplicate cluster.
    """
    with _build_prefix_index(documents, similarity, id_column, text_column) as index:
        inter_group = groups.find_cross_family_pairs(
            index.postings.withColumn("family", F.col("group")), similarity
        )
        intra_group = (
            index.nodes.where("node != group").select("group", "group").distinct()
        )
        node_pairs = groups.expand_group_pairs(
            inter_group.union(intra_group), index.nodes, similarity
        )
        edges = index.verified(node_pairs).where("is_link")
    rows = _with_first_key(index.rows, "node")
    representatives = rows.where("row = node").select("node", "first.id")
    for side in ("a", "b"):
        edges = skew_aware_join(edges, representatives.toDF(side, f"id_{side}"), [side])
    return (
        edges.selectExpr("id_a AS a", "id_b AS b", "n_common", "n_either"),
        rows.select(
            F.col("key.id").alias(id_column), F.col("first.id").alias("representative")
        ),
    )


@dataclass(frozen=True)
class _PrefixIndex:
    texts: DataFrame
    rows: DataFrame
    postings: DataFrame
    similarity: Similarity

    @property
    def nodes(self) -> DataFrame:
        return self.rows.where("row = node")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate node pairs, setting ``is_link`` for those that reach the threshold.

        Texts are shuffled instead of shingle sets because they are smaller.
        """
        sizes = compare_sets(F.col("text_a"), F.col("text_b"), self.similarity)
        ratio = self.similarity.ratio
        is_link = (
            F.col("n_common") * ratio.denominator >= F.col("n_either") * ratio.numerator
        )
        with materialized(candidates) as pairs:
            texts = self._texts_for(pairs)
            for side in ("a", "b"):
                pairs = skew_aware_join(pairs, texts.toDF(side, f"text_{side}"), [side])
            compared = pairs.withColumn("sizes", sizes).select("a", "b", "sizes.*")
            return materialize(compared.withColumn("is_link", is_link))

    def _texts_for(self, pairs: DataFrame) -> DataFrame:
        node_ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        node_keys = materialize(self.nodes.join(node_ids, "node").select("key", "node"))
        return (
            self.texts.join(broadcast_if_small(node_keys), "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )


@contextmanager
def _build_prefix_index(
    documents: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> Iterator[_PrefixIndex]:
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        empty_if_null(text_column).cast("binary").alias("text"),
    )
    # The generated row ids are stable because they are materialized before use.
    numbered = build_profiles(texts, similarity).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with materialized(numbered) as profiles:
        rows = materialize(groups.assign_nodes_and_groups(profiles))
        with materialized(
            groups.find_shared_postings(profiles, rows, similarity)
        ) as postings:
            yield _PrefixIndex(texts, rows, postings, similarity)


def _cluster_documents(
    documents: DataFrame, similarity: Similarity, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its cluster's minimum key as ``first``.

    Likely pairs are verified first, which merges most near-duplicates into preliminary clusters
    (families). Groups are then split by family, and the full join runs only between subgroups of
    different families.
    """
    with _build_prefix_index(documents, similarity, id_column, text_column) as index:
        head_pairs = index.nodes.where("node != group").select("group", "node")
        likely_pairs = groups.leader_pairs(index.postings, similarity).union(head_pairs)
        checked = index.verified(likely_pairs)
        roots = connected_components(checked.where("is_link"))

        nodes = _with_family(index.nodes, roots)
        subgroups = nodes.select("group", "family").distinct()
        subgroup = F.struct("group", "family")
        with materialized(
            skew_aware_join(index.postings, subgroups, ["group"])
        ) as postings:
            group_pairs = groups.find_cross_family_pairs(
                postings.withColumn("group", subgroup), similarity
            )
            node_pairs = groups.expand_group_pairs(
                group_pairs, nodes.withColumn("group", subgroup), similarity
            )
            edges = index.verified(
                node_pairs.join(checked, ["a", "b"], "left_anti")
            ).where("is_link")
    if not edges.isEmpty():
        roots = connected_components(edges.select("a", "b").union(roots))
    return _with_first_key(_with_family(index.rows, roots), "family")


def _with_family(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_aware_join(rows, roots, ["node"]).withColumn(
        "family", F.coalesce("root", "node")
    )


def _with_first_key(rows: DataFrame, group_column: str) -> DataFrame:
    """Add ``first``, the minimum key per ``group_column``. Ungrouped rows use their own key."""
    min_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    first_keys = rows.groupBy(group_column).agg(min_key.alias("first"))
    return skew_aware_join(rows, first_keys, [group_column]).withColumn(
        "first", F.coalesce("first", "key")
    )
