import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import exact_dedup
from tallywatch.llm import rows as row_helpers
from tallywatch.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    sha256,
)
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = "long text " * 200_000
EDGE_CASE_ROWS = [
    *enumerate(
        [
            "a b",
            "a \t\n\x0b\x0c\r b",
            "a\nb",
            " a b",
            "a b ",
            "A b",
            "a\u00a0b",
            "a\x1cb",
        ]
    ),
    *[(10, None), (11, ""), (12, " "), (13, "\n\n")],
    *[(20, LONG_TEXT), (21, LONG_TEXT.replace(" ", "  ")), (22, LONG_TEXT + "!")],
    *[(30, "twice"), (30, "twice"), (31, "twice")],
    *[(None, "no id"), (40, "no id"), (None, "only null"), (None, None)],
]


def brute_force_dedup(docs) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


def make_skewed_rows():
    rng = random.Random(1)
    texts = [rng.choice(["hot one", "hot\none", "hot two"]) for _ in range(600)]
    texts += [f"text {rng.randrange(400)}" for _ in range(900)]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(
    "values", [EDGE_CASE_ROWS, make_skewed_rows(), []], ids=["odd", "skewed", "empty"]
)
def test_groups_match_brute_force(values):
    assert to_multiset(
        group_exact_duplicates(make_df(DOCUMENT_SCHEMA, values).repartition(5)),
        *DEDUP_COLUMNS,
    ) == brute_force_dedup(values)


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_compares_full_text_with_and_without_salting(digest, monkeypatch):
    monkeypatch.setattr(row_helpers, "MAX_HEAVY_KEYS", 8)
    df = make_df(DOCUMENT_SCHEMA, make_skewed_rows()).repartition(5)
    expected = brute_force_dedup(make_skewed_rows())
    assert (
        to_multiset(group_exact_duplicates(df, digest=digest), *DEDUP_COLUMNS)
        == expected
    )
    expected_ids = Counter((doc_id,) for doc_id, _, _, is_kept in expected if is_kept)
    assert (
        to_multiset(drop_exact_duplicates(df, digest=digest), "doc_id") == expected_ids
    )


def test_digest_is_computed_from_normalized_text():
    actual = rows(group_exact_duplicates(make_documents(["é \n b"])), "digest")
    assert actual == [(hashlib.sha256("é b".encode()).hexdigest(),)]


def test_deduplicates_texts_within_batch():
    batch = pa.record_batch({"id": [5, None, 3, 4], "text": ["a", "a", "a", None]})
    [deduped_batch] = exact_dedup._deduplicate_batches(iter([batch]))
    assert deduped_batch.to_pydict() == {
        "id": [3, 4],
        "text": ["a", None],
        "members": [[3, 5, None], [4]],
    }


def test_salts_only_hot_keys():
    df = make_documents(["hot"] * 100 + ["lone"]).repartition(6)
    salted_df = exact_dedup._deduplicate_salted(df, "doc_id", "text", [], sha256)
    assert set(rows(salted_df, "text", "salt")) == {
        ("lone", None),
        *[("hot", n) for n in range(6)],
    }


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text():
    df = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, EDGE_CASE_ROWS)).repartition(
        3
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert to_multiset(deduped_df, "doc_id", "text") <= Counter(EDGE_CASE_ROWS)
    expected_ids = Counter(
        (row[0],) for row in brute_force_dedup(EDGE_CASE_ROWS).elements() if row[3]
    )
    assert to_multiset(deduped_df, "doc_id") == expected_ids
    assert to_multiset(group_exact_duplicates(df), *DEDUP_COLUMNS) == brute_force_dedup(
        EDGE_CASE_ROWS
    )
