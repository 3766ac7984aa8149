import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywatch.llm import rows as row_helpers
from tallywatch.llm.decontamination import drop_contaminated, find_contamination, winnow
from tallywatch.llm.tables import BENCHMARK
from tallywatch.session import overridden
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(docs, items, window) -> Counter:
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            ngram_index.setdefault(words[i : i + window], set()).add(item_id)
    expected = Counter()
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if words[start:end] in ngram_index:
                    hit_positions.update(range(start, end))
                    item_ids |= ngram_index[words[start:end]] - {None}
        expected[
            doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))
        ] += 1
    return expected


def collect_matches(df) -> Counter:
    matches = Counter()
    for doc_id, n_words, overlap in rows(df, "doc_id", "n_words", "contamination"):
        overlap = overlap or {"n_hit": 0, "spans": [], "item_ids": []}
        hit_positions = tuple(
            i for span in overlap["spans"] for i in range(span["start"], span["end"])
        )
        assert len(hit_positions) == overlap["n_hit"]
        matches[doc_id, n_words, hit_positions, tuple(overlap["item_ids"])] += 1
    return matches


@pytest.mark.parametrize("window", [10, 6])
def test_contamination_matches_brute_force_on_small_vocabulary(
    spark, window, monkeypatch
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(window)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 25)]
    items += [(1, "z"), (2, "y a"), (3, "y b b"), (4, "a a y b")]
    texts = (
        rng.choices("abyz", [40, 40, 4, 1], k=rng.randrange(60)) for _ in range(300)
    )
    docs = list(enumerate(map(" ".join, texts)))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            make_df(DOCUMENT_SCHEMA, docs), make_df(BENCHMARK, items), window
        )
        assert collect_matches(result_df) == brute_force_contamination(
            docs, items, window
        )


def test_handles_edge_case_documents_and_benchmark_items():
    rng = random.Random(7)
    words = generate_words(rng, 30)
    null_id_text = generate_text(rng, 12)
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (10, "_".join(words[5:15])),
        (2, "É 🙂"),
    ]
    items += [(None, null_id_text), (3, None), (4, "?!")]
    leaked_text = ",\n".join(words[5:15]).upper()
    docs = [
        (1, None),
        (2, ""),
        (3, " ".join(words[:9])),
        (4, "é 🙂"),
        (5, "É-🙂"),
        (6, null_id_text),
    ]
    docs += [
        (7, leaked_text),
        (7, leaked_text),
        (7, "clean"),
        (None, leaked_text),
        (None, "clean"),
    ]
    docs += [(8, f"{generate_text(rng, 60_000)} {leaked_text}")]
    docs_df = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, docs))
    benchmark_df = make_df(BENCHMARK, items)

    result_df = find_contamination(docs_df, with_conflicting_columns(benchmark_df))
    assert collect_matches(result_df) == brute_force_contamination(docs, items, 10)
    assert_conflicting_columns_preserved(result_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        [*docs[:4], (7, "clean"), (None, "clean")]
    )


def test_handles_empty_inputs():
    assert rows(drop_contaminated(make_documents(["a b"]), make_df(BENCHMARK, []))) == [
        (0, "a b")
    ]
    assert find_contamination(
        make_documents([]), make_df(BENCHMARK, [(1, "a b")])
    ).isEmpty()


def test_winnowing_covers_every_window_with_few_fingerprints():
    docs_df = make_documents([generate_text(random.Random(8), 5_000)])
    runs = rows(docs_df.select(F.inline(winnow(F.split("text", " "), 10))))
    assert [i for _, first, last in runs for i in range(first, last + 1)] == list(
        range(4_991)
    )
    assert len(runs) < 5_000 / 3
