"""PII detection with regex rules and pattern bootstrapping, implemented entirely in Spark SQL.

Four kinds of PII are detected by regex and serve as seeds. The words on either side of a mention
are its context patterns. Patterns and the distinct values they occur with form a bipartite graph,
which is scored iteratively: a pattern is trusted if it rarely occurs elsewhere and its values are
already known, and the remaining values of a trusted pattern become known. Those are then tagged
wherever they occur, and their own contexts are scored in the next iteration. The approach follows
Agichtein and Gravano, "Snowball" (2000).

Null or empty text has no spans. Every row gets the spans of its own text, even if its id is null
or duplicated. Support is counted in distinct values, so duplicate documents add no support. Empty
input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.evaluation import evaluate_once, bind_once
from tallywatch.llm.rows import (
    broadcast_if_small,
    with_lookup_column,
    empty_if_null,
    row_key,
)
from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize, materialized

DISCOVERED_KIND = "identifier"
MIN_IDENTIFIER_LENGTH = 6

# Maximum words per pattern, and the size of the context window on each side of a mention.
PATTERN_WORDS = 3
PATTERN_CONTEXT_CHARS = 120

# Phrases that commonly precede an identifier or a credential.
CUES = (
    "account number",
    "api key",
    "iban",
    "passport",
    "password",
    "ssn",
    "token",
    "username",
)

# Number of 64-bit rows in the bitmap prefilter, which avoids counting most phrases in the corpus.
PREFILTER_ROWS = 1 << 18

_SPAN_BYTES = 56


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control how aggressively new identifiers are discovered.

    A pattern's confidence is the fraction of its occurrences adjacent to a mention, times
    ``support / (support + 1 + unknown_weight * unknown values)``, where support is the summed
    confidence of its known values. The defaults require at least three seeds. A value is accepted
    if at least ``min_share`` of its mentions occur with a single trusted pattern, which filters out
    dates and common numbers.

    ``cues`` are lowercase patterns that need no support but must still be selective. They start
    discovery when seeds are scarce, and for kinds that share no context with a seed.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    min_share: float = 0.1
    max_turns: int = 4
    cues: tuple[str, ...] = CUES


class PiiRule(NamedTuple):
    """The regex for one kind of PII, and the validator that each match must pass."""

    regex: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda a, b: a + b
    )
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
PII_RULES = {
    "email": PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": PiiRule(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": PiiRule(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": PiiRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    # Any token with a digit, @ or _. Segments are joined by one of .+/- or a space between digits.
    DISCOVERED_KIND: PiiRule(
        r"(?<![\w@])(?<![\w@][.+/-])(?=(?:[A-Za-z]++[.+/-]?+)*+[0-9_@])"
        r"[\w@]++(?:(?:[.+/-]|(?<=[0-9]) (?=[0-9]))[\w@]++)*+",
        lambda value: F.length(value) >= MIN_IDENTIFIER_LENGTH,
    ),
}

# Every match of every rule contains at least one of these characters.
_CANDIDATE_CHAR_PATTERN = "[0-9@_]"


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected PII, preserving all other columns.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Spans are
    sorted by start, then by kind in ``PII_RULES`` order. Each seed kind yields its leftmost
    non-overlapping matches, minus the invalid ones; different kinds may overlap. Discovered
    identifiers have the kind ``DISCOVERED_KIND`` and never overlap another span.
    """
    key = row_key(id_column, text_column)
    texts = documents.select(key.alias("key"), empty_if_null(text_column).alias("text"))
    with (
        materialized(_extract_mentions(texts)) as mentions,
        materialized(_build_pattern_edges(mentions)) as edges,
    ):
        known_values = _bootstrap_identifiers(
            mentions, edges, _compute_selectivity(edges, texts), settings
        )
        spans = materialize(
            _collect_spans(
                skew_aware_join(
                    mentions, known_values.select("value"), ["value"], "left_semi"
                )
            )
        )
    spans = broadcast_if_small(spans, F.size("spans") * _SPAN_BYTES)
    annotated = with_lookup_column(documents, key, spans, "spans")
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and non-overlapping candidates, with their offsets and surrounding context.

    Spark's regex functions don't return offsets, so they are computed as a running sum of match and
    gap lengths.
    """

    def extract_matches(kind: str, rule: PiiRule) -> Column:
        return bind_once(
            F.regexp_extract_all("text", F.lit(rule.regex), 0),
            lambda matches: F.struct(
                F.lit(kind).alias("kind"),
                matches.alias("matches"),
                F.when(F.size(matches) > 0, F.split("text", rule.regex)).alias("gaps"),
            ),
        )

    before = F.get("gaps", "at")
    after = F.get("gaps", F.col("at") + 1)
    matches = (
        texts.where(F.col("text").rlike(_CANDIDATE_CHAR_PATTERN))
        .select(
            "key",
            F.inline(F.array(*[extract_matches(*item) for item in PII_RULES.items()])),
        )
        .select("key", "kind", "gaps", F.posexplode("matches").alias("at", "value"))
        .select(
            *("key", "kind", "at", "value"),
            F.length(before).alias("n_skipped"),
            F.right(before, F.lit(PATTERN_CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(PATTERN_CONTEXT_CHARS)).alias("after"),
        )
    )
    kind_window = Window.partitionBy("key", "kind").orderBy("at")
    is_valid = F.coalesce(
        *[
            F.when(F.col("kind") == kind, rule.is_valid(F.col("value")))
            for kind, rule in PII_RULES.items()
        ]
    )
    with_offsets = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("n_mentions"))
        .repartition("key")
        .withColumn(
            "end", F.sum(F.col("n_skipped") + F.length("value")).over(kind_window)
        )
        .where(is_valid)
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("is_seed", F.col("kind") != DISCOVERED_KIND)
    )
    doc_window = Window.partitionBy("key").orderBy("start", "kind")
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_prev_end > F.col("start")) | (
        F.lead("start").over(doc_window) < F.col("end")
    )
    return (
        with_offsets.withColumn("overlaps", overlaps.eqNullSafe(True))
        .where(F.col("is_seed") | ~F.col("overlaps"))
        .withColumn("value", F.lower("value"))
        .drop("at", "n_skipped", "overlaps")
    )


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Count mentions by ``side``, ``phrase`` and ``value``, for patterns with multiple values.

    ``share`` is that count as a fraction of the value's total mentions.
    """
    patterns = [
        F.when(
            F.size(side) >= n,
            F.struct(
                F.lit(side).alias("side"),
                F.xxhash64(F.slice(side, -n if side == "before" else 1, n)).alias(
                    "phrase"
                ),
            ),
        )
        for side in ("before", "after")
        for n in range(1, PATTERN_WORDS + 1)
    ]
    edges = (
        mentions.withColumns(
            {side: _words(F.col(side)) for side in ("before", "after")}
        )
        .select("value", "n_mentions", F.inline(F.array_compact(F.array(*patterns))))
        .groupBy("side", "phrase", "value")
        .agg(F.sum("n_mentions").alias("n_mentions"))
    )
    shared_patterns = edges.groupBy("side", "phrase").count().where("count > 1")
    totals = mentions.groupBy("value").agg(F.sum("n_mentions").alias("total"))
    return (
        skew_aware_join(
            skew_aware_join(edges, shared_patterns, ["side", "phrase"], "left_semi"),
            totals,
            ["value"],
        )
        .withColumn("share", F.col("n_mentions") / F.col("total"))
        .drop("total")
    )


def _compute_selectivity(edges: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the fraction of each pattern's corpus occurrences that are adjacent to a mention."""
    bitmap_row = F.pmod("phrase", F.lit(PREFILTER_ROWS))
    bit_mask = F.expr("shiftleft(1L, cast(shiftrightunsigned(phrase, 58) AS int))")
    prefilter = edges.groupBy(bitmap_row.alias("row")).agg(
        F.bit_or(bit_mask).alias("bits")
    )

    lengths = range(1, PATTERN_WORDS + 1)
    shifted = [F.slice("words", n, F.size("words")).alias(f"word_{n}") for n in lengths]
    phrases = [
        F.when(
            F.col(f"word_{n}").isNotNull(),
            F.xxhash64(*[f"word_{k}" for k in lengths[:n]]),
        )
        for n in lengths
    ]
    phrase_counts = (
        texts.select(evaluate_once(_words(F.col("text"))).alias("words"))
        .select(F.inline(F.arrays_zip(*shifted)))
        .select(F.explode(F.array(*phrases)).alias("phrase"))
        .withColumn("row", bitmap_row)
        .join(F.broadcast(prefilter), "row")
        .where(F.col("bits").bitwiseAND(bit_mask) != 0)
        .groupBy("phrase")
        .agg(F.count("*").alias("n_uses"))
    )
    mention_counts = edges.groupBy("side", "phrase").agg(
        F.sum("n_mentions").alias("n_mentions")
    )
    selectivity = F.col("n_mentions") / F.greatest("n_mentions", "n_uses")
    return materialize(
        mention_counts.join(phrase_counts, "phrase").select(
            "side", "phrase", selectivity.alias("selectivity")
        )
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    edges: DataFrame,
    selectivity: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return each seed or discovered ``value`` with its ``confidence``, which is 1 for seeds."""
    pattern_keys = ["side", "phrase"]
    eligible = selectivity.where(F.col("selectivity") >= settings.min_confidence)
    graph = materialize(skew_aware_join(edges, eligible, pattern_keys, "inner"))
    seeds = mentions.where("is_seed").select("value", F.lit(1.0).alias("confidence"))
    known_values = materialize(seeds.distinct())

    support = F.sum("confidence")
    n_unknown = F.count_if(F.col("confidence").isNull())
    cues = [F.xxhash64(F.lit(cue.split())) for cue in settings.cues]
    purity = F.when(
        (F.col("side") == "before") & F.col("phrase").isin(cues), 1.0
    ).otherwise(support / (support + 1 + settings.unknown_weight * n_unknown))
    for _ in range(settings.max_turns):
        trusted = (
            skew_aware_join(graph, known_values, ["value"])
            .groupBy(*pattern_keys)
            .agg(F.round(F.max("selectivity") * purity, 6).alias("confidence"))
            .where(F.col("confidence") >= settings.min_confidence)
        )
        discovered = materialize(
            skew_aware_join(
                graph.where(F.col("share") >= settings.min_share),
                trusted,
                pattern_keys,
                "inner",
            )
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
            .join(known_values, "value", "left_anti")
        )
        if discovered.isEmpty():
            break
        known_values = known_values.unionByName(discovered)
    return known_values


def _collect_spans(mentions: DataFrame) -> DataFrame:
    rank = F.array_position(F.lit(list(PII_RULES)), F.col("kind"))
    ordered = F.sort_array(F.collect_list(F.struct("start", rank, "end", "kind")))
    spans = F.transform(
        ordered,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return mentions.groupBy("key").agg(spans.alias("spans"))
