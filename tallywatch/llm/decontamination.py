"""Detect benchmark contamination in training documents by winnowing, using only Spark SQL.

A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.
Both documents and windows are fingerprinted by the minimum k-gram hash in each winnowing window
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical word sequences have identical
fingerprints, so the fingerprint join has no false negatives while using fewer than one row per
three words. Each candidate hit is then expanded to full windows and verified word for word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty
texts have no words and never match. Each row is checked against its own text, even if its id is
null or duplicated. Reported item ids are deduplicated; an item with a null id can match but is not
reported. An empty benchmark leaves every document clean, and empty input produces empty output.
"""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.evaluation import evaluate_once, bind_once
from tallywatch.llm.rows import (
    broadcast_if_small,
    with_lookup_column,
    anti_join,
    empty_if_null,
    row_key,
)
from tallywatch.sources.scratch import materialize, materialized

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

WINDOW_WORDS = 10
KGRAM_WORDS = 5

# Items shorter than a window are fingerprinted by prefix, using the longest length here that fits.
SHORT_WINNOW_LENGTHS = (1, 2, KGRAM_WORDS)

_HIT_BYTES = 40


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents against the ``text`` of each benchmark ``item_id``, keeping other columns.

    Adds ``n_words`` and ``contamination``. The latter is null for clean documents. Otherwise it
    holds ``n_hit`` (the number of words covered by matching windows), ``spans`` (merged word ranges
    from ``start`` to ``end``, exclusive) and ``item_ids`` (the sorted ids of the matched items).
    """
    contaminated = _compute_contamination(
        documents, benchmark, window, id_column, text_column
    )
    n_entries = F.size("contamination.spans") + F.size("contamination.item_ids")
    return with_lookup_column(
        documents.withColumn(
            "n_words", F.regexp_count(empty_if_null(text_column), F.lit(WORD_PATTERN))
        ),
        row_key(id_column, text_column),
        broadcast_if_small(contaminated, n_entries * _HIT_BYTES),
        "contamination",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark window, leaving the rest unchanged."""
    contaminated_keys = _compute_contamination(
        documents, benchmark, window, id_column, text_column
    ).select("key")
    return anti_join(
        documents,
        row_key(id_column, text_column),
        broadcast_if_small(contaminated_keys),
    )


def winnow(words: Column, winnow_length: int) -> Column:
    """Return each ``fingerprint`` with the ``first`` and ``last`` start offset of its windows."""

    def build_runs(min_hashes: Column, starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.struct(
                min_hashes[start].alias("fingerprint"),
                start.alias("first"),
                (F.coalesce(F.get(starts, i + 1), F.size(min_hashes)) - 1).alias(
                    "last"
                ),
            ),
        )

    def find_run_starts(min_hashes: Column) -> Column:
        return F.array_compact(
            F.transform(
                min_hashes,
                lambda value, i: F.when(~value.eqNullSafe(F.get(min_hashes, i - 1)), i),
            )
        )

    return bind_once(
        _min_kgram_hashes(words, winnow_length),
        lambda min_hashes: bind_once(
            find_run_starts(min_hashes), lambda starts: build_runs(min_hashes, starts)
        ),
    )


def _words(text: Column) -> Column:
    # For ASCII text, lower() is equivalent to translate() and much faster.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _min_kgram_hashes(words: Column, winnow_length: int) -> Column:
    """Return the minimum k-gram hash in each sliding window of ``winnow_length`` words."""
    k = min(winnow_length, KGRAM_WORDS)
    hashes = _sliding_reduce(words, k, F.xxhash64)
    return (
        hashes
        if k == winnow_length
        else _sliding_reduce(hashes, winnow_length - k + 1, F.least)
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    def reduce_windows(array: Column) -> Column:
        first_values = F.slice(
            array, 1, F.greatest(F.size(array) - (width - 1), F.lit(0))
        )
        return F.transform(
            first_values,
            lambda first, i: combine(
                first, *[array[i + offset] for offset in range(1, width)]
            ),
        )

    return bind_once(values, reduce_windows)


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``key`` and ``contamination`` for each contaminated document."""
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        empty_if_null(text_column).alias("text"),
    )
    with (
        materialized(_build_benchmark_windows(benchmark, window)) as windows,
        materialized(_find_fingerprint_hits(texts, windows, window)) as candidates,
    ):
        return materialize(_summarize_matches(_verify_hits(texts, candidates, windows)))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    winnow_lengths = sorted(
        {window, *(length for length in SHORT_WINNOW_LENGTHS if length < window)}
    )
    prefix_fingerprints = [
        F.when(
            F.col("length") >= winnow_length,
            F.struct(
                F.lit(winnow_length).alias("stretch"),
                _min_kgram_hashes(F.col("words"), winnow_length)[0].alias(
                    "fingerprint"
                ),
            ),
        )
        for winnow_length in reversed(winnow_lengths)
    ]
    return (
        benchmark.select(
            "item_id", evaluate_once(_words(empty_if_null("text"))).alias("all")
        )
        .withColumn("length", F.least(F.size("all"), F.lit(window)))
        .where("length > 0")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)),
        )
        .select("item_id", "length", F.slice("all", "start", "length").alias("words"))
        .select(
            "*",
            F.array_join("words", " ").alias("phrase"),
            F.coalesce(*prefix_fingerprints).alias("by"),
        )
        .select("item_id", "length", "phrase", "by.*")
        .distinct()
    )


def _find_fingerprint_hits(
    texts: DataFrame, windows: DataFrame, window: int
) -> DataFrame:
    """Collect the offsets and window ``length`` of each document's fingerprint matches.

    Item ids are joined later, so a phrase shared by many items causes no join fan-out here.
    """
    index = materialize(windows.select("stretch", "fingerprint", "length").distinct())
    winnow_lengths = [
        row.stretch for row in index.select("stretch").distinct().collect()
    ] or [window]
    hits = [
        texts.select(
            "key", F.inline(winnow(_words(F.col("text")), winnow_length))
        ).join(
            broadcast_if_small(index.where(F.col("stretch") == winnow_length)),
            "fingerprint",
        )
        for winnow_length in winnow_lengths
    ]
    return (
        reduce(DataFrame.unionByName, hits)
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "last", "length")).alias("hits"))
    )


def _verify_hits(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``start``, ``length`` and ``item_id`` for each exact match among the candidates."""
    return (
        texts.join(broadcast_if_small(candidates, F.size("hits") * _HIT_BYTES), "key")
        .select("key", "hits", evaluate_once(_words(F.col("text"))).alias("words"))
        .select("key", "words", F.inline("hits"))
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .withColumn(
            "phrase", F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
        )
        .select("key", "start", "length", "phrase")
        .join(
            broadcast_if_small(windows, F.octet_length("phrase")), ["phrase", "length"]
        )
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    def expand_range(match: Column) -> Column:
        return F.sequence(match["start"], match["start"] + match["length"] - 1)

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    match_ranges = F.collect_set(F.struct("start", "length"))
    per_document = matches.groupBy("key").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.transform(match_ranges, expand_range)))
        ).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans = F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)
    contamination = F.struct(
        F.size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )
    return per_document.select("key", contamination.alias("contamination"))
