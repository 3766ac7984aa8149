import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallywatch.llm.jaccard import (
    Similarity,
    drop_near_copies,
    groups,
    join,
    similar_pairs,
    similarity_classes,
)
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - shingle_size, 0) + 1 if words else 0
    return frozenset(tuple(words[i : i + shingle_size]) for i in range(n_shingles))


def find_similar_pairs(sets, similarity):
    threshold = Fraction(str(similarity.threshold))
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := sets[a] & sets[b])
        and len(overlap) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_clusters(texts, similarity) -> Counter:
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(sets)))
    for a, b in find_similar_pairs(sets, similarity):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return Counter(zip(range(len(sets)), map(len, sets), labels))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = generate_words(rng, rng.randrange(2), 1)
    return words


@pytest.fixture(scope="module")
def drifting():
    """Generate near-duplicate chains from a 40-word vocabulary, with many pairs near any threshold."""
    rng = random.Random(12)
    texts = [generate_words(rng, rng.choice([1, 4, 12, 40, 150]), 1) for _ in range(30)]
    for _ in range(400):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 0.9), Similarity(1, 0.75)], ids=str
)
def test_clusters_match_brute_force(drifting, similarity):
    clusters_df = similarity_classes(make_documents(drifting), similarity)
    assert to_multiset(clusters_df) == brute_force_clusters(drifting, similarity)


def test_clusters_match_brute_force_without_leader_pairs(drifting, monkeypatch):
    monkeypatch.setattr(
        groups, "leader_pairs", lambda *_: make_df("a bigint, b bigint", [])
    )
    assert to_multiset(
        similarity_classes(make_documents(drifting))
    ) == brute_force_clusters(drifting, Similarity())


def test_finds_all_similar_pairs_of_distinct_shingle_sets(drifting):
    sets = [shingles(text, 2) for text in drifting]
    pairs_df, members_df = similar_pairs(make_documents(drifting), Similarity(2, 0.8))
    canonical_ids = [sets.index(s) if s else i for i, s in enumerate(sets)]
    assert to_multiset(members_df) == Counter(enumerate(canonical_ids))
    assert Counter((*sorted(row[:2]), *row[2:]) for row in rows(pairs_df)) == Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in find_similar_pairs(sets, Similarity(2, 0.8))
        if canonical_ids[a] == a and canonical_ids[b] == b
    )


def test_verifies_pairs_within_group_with_inclusive_threshold():
    """Three texts share a rare-word prefix, but only two also match on their frequent words."""
    rare, frequent_a, frequent_b = (
        [f"{name}{n}" for n in range(30)] for name in ("rare", "one", "other")
    )
    texts = [
        rare + frequent_a,
        rare + frequent_b,
        rare + frequent_b[1:] + frequent_a[:1],
        *[frequent_a, frequent_b] * 5,
    ]
    texts += [
        list("abcdefghi"),
        list("abcdefghij"),
        list("klmnopqr"),
        list("klmnopqrs"),
    ]
    texts = [" ".join(words) for words in texts]
    actual = to_multiset(similarity_classes(make_documents(texts), Similarity(1, 0.9)))
    assert actual == brute_force_clusters(texts, Similarity(1, 0.9))
    assert {(0, 60, 0), (2, 60, 1), (14, 10, 13), (16, 9, 16)} <= actual.keys()


def test_multi_set_group_joins_only_other_group_sharing_its_rare_words():
    rare, frequent = (
        [f"{name}{n}" for n in range(40)] for name in ("rare", "frequent")
    )
    texts = [
        rare + frequent[1:],
        rare + frequent[:-1],
        rare + frequent,
        *[frequent] * 5,
    ]
    texts = [" ".join(words) for words in texts]
    actual = to_multiset(similarity_classes(make_documents(texts), Similarity(1, 0.9)))
    assert actual == brute_force_clusters(texts, Similarity(1, 0.9))
    assert {(0, 79, 0), (1, 79, 0), (2, 80, 0)} <= actual.keys()


def test_avoids_all_pairs_comparison_within_near_duplicate_cluster(monkeypatch):
    """Only variants just below the similarity threshold to the original need many comparisons."""
    rng = random.Random(13)
    original = generate_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, n % 7)) for n in range(2_100)]
    compared_pairs = []
    original_verified = join._PrefixIndex.verified

    def record_and_verify(index, candidates_df):
        ids = dict(rows(index.nodes.select("node", "key.id")))
        compared_pairs.extend((ids[a], ids[b]) for a, b in rows(candidates_df))
        return original_verified(index, candidates_df)

    monkeypatch.setattr(join._PrefixIndex, "verified", record_and_verify)
    actual = rows(similarity_classes(make_documents(texts), Similarity(3, 0.9)))
    cluster = {doc_id for doc_id, _, component in actual if component == 0}
    assert cluster >= {doc_id for doc_id in range(len(texts)) if doc_id % 7 <= 3}
    assert sum(a in cluster and b in cluster for a, b in compared_pairs) < 5 * len(
        cluster
    )


def test_drop_near_copies_keeps_one_unchanged_row_per_cluster():
    long_text = generate_text(random.Random(14), 150_000)
    expected = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    expected += [
        (10, "twice"),
        (10, "another"),
        (None, "no id"),
        (11, "a b"),
        (12, "a\xa0b"),
    ]
    duplicates = [
        (5, "one\tTWO "),
        (9, f"{long_text} more"),
        (10, "twice"),
        (None, "twice"),
    ]
    df = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, duplicates + expected))
    deduped_df = drop_near_copies(df)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected)
    assert deduped_df.columns == df.columns
    assert_conflicting_columns_preserved(deduped_df)
