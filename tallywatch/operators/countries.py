"""Resolve territory names to countries by exact, fuzzy or phrase matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.names import flag, hashtag, name_key, without_accents
from tallywatch.operators.skew import skew_aware_join
from tallywatch.sources.scratch import materialize

# In scripts written without spaces, each letter is tokenized as a word.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]+|\p{{L}}"


def with_country(
    df: DataFrame, aliases: DataFrame, name_col: str = "rec_territory"
) -> DataFrame:
    """Add the country and ``flag`` whose alias exactly matches the normalized ``name_col``."""
    keyed = df.withColumn("name_key", name_key(F.col(name_col)))
    return skew_aware_join(keyed, aliases, ["name_key"]).withColumn(
        "flag", flag(F.col("iso2"))
    )


def summarize_spellings(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct territory with its hashtag, country, flag and sheet count."""
    sheet_counts = df.groupBy("rec_territory").agg(
        F.count_distinct("sheet_id").alias("n_sheets")
    )
    tag = hashtag(F.col("rec_territory"))
    return with_country(sheet_counts, aliases).select(
        "rec_territory",
        tag.alias("hashtag"),
        "iso2",
        "country_name",
        "flag",
        "n_sheets",
    )


def find_nearest_aliases(
    df: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find the nearest alias within ``max_distance`` edits, if any, for each unmatched territory.

    When an alias is split into ``max_distance + 1`` segments, at least one is unaffected by the
    edits and stays near its original position. Joining on segments therefore finds every alias
    within the distance without a cross join.
    """
    key = F.col("key")
    unmatched = (
        _materialize_distinct_names(df, materialize)
        .withColumn("key", name_key(F.col("rec_territory")))
        .where(key != "")
        .join(aliases.select(F.col("name_key").alias("key")), "key", "anti")
    )
    n_segments = max_distance + 1
    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1)))
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(F.col("length") * (F.col("piece_no") + step) / n_segments).cast(
                "int"
            )
            for step in (0, 1)
        )
        return F.when(
            start + shift >= 0, F.col(text_col).substr(start + shift + 1, end - start)
        )

    alias_segments = aliases.select(
        "name_key",
        "iso2",
        F.length("name_key").alias("length"),
        segment_indices.alias("piece_no"),
    ).withColumn("piece", extract_segment("name_key", F.lit(0)))
    probes = (
        unmatched.select(key, offsets.alias("extra"))
        .withColumn("shift", offsets)
        # Edits before a segment cause its shift; edits after it, the remaining length difference.
        .where(F.abs("shift") + F.abs(F.col("extra") - F.col("shift")) <= max_distance)
        .withColumn("piece_no", segment_indices)
        .withColumn("length", F.length(key) - F.col("extra"))
        .withColumn("piece", extract_segment("key", F.col("shift")))
    )
    nearest = (
        skew_aware_join(
            probes, alias_segments, ["length", "piece_no", "piece"], "inner"
        )
        .withColumn("distance", F.levenshtein(key, "name_key"))
        .where(F.col("distance") <= max_distance)
        .groupBy("key")
        .agg(F.min(F.struct("distance", "name_key", "iso2")).alias("nearest"))
    )
    return skew_aware_join(unmatched, nearest, ["key"]).select(
        "rec_territory", "nearest.name_key", "nearest.iso2", "nearest.distance"
    )


def find_countries_in_names(
    df: DataFrame,
    aliases: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Match each distinct territory to the country in its name, allowing surrounding words.

    ``match`` is ``exact`` if the whole name is an alias, or ``contained`` if a sequence of whole
    words is, ignoring accents. A longer match takes precedence over those nested in it, so North
    Avia does not match Avia. A name with multiple countries is ``ambiguous`` and a name with no
    country is ``none``; neither gets a flag.
    """
    names = _materialize_distinct_names(df, materialize_fn)
    unaccented_aliases = aliases.select(
        without_accents(F.col("name_key")).alias("phrase"), "iso2", "country_name"
    )
    # Every word has at least one letter, so this also bounds the word count of a matching phrase.
    max_alias_len = aliases.agg(F.max(F.length("name_key"))).first()[0] or 1

    words = F.regexp_extract_all(
        without_accents(F.lower("rec_territory")), F.lit(_WORD), 0
    )
    first, last = F.col("first"), F.col("last")
    phrases = (
        names.withColumn("words", words)
        .select("*", F.posexplode("words").alias("first", "word"))
        .withColumn(
            "last",
            F.explode(
                F.sequence(first, F.least(first + max_alias_len, F.size("words")) - 1)
            ),
        )
        .withColumn(
            "phrase", F.array_join(F.slice("words", first + 1, last - first + 1), "")
        )
        .where(F.length("phrase") <= max_alias_len)
        .select("rec_territory", first, last, "phrase")
    )
    span_window = Window.partitionBy("rec_territory").orderBy(first, last.desc())
    covering_span = F.max(F.struct(last, (-first).alias("start"))).over(span_window)
    phrase_matches = (
        skew_aware_join(phrases, unaccented_aliases, ["phrase"], "inner")
        .withColumn("covering", covering_span)
        .where((F.col("covering.last") == last) & (F.col("covering.start") == -first))
        .groupBy("rec_territory")
        .agg(
            F.min(F.struct("iso2", "country_name")).alias("inside"),
            (F.min("iso2") == F.max("iso2")).alias("unanimous"),
        )
    )
    contained_country = F.when(F.col("unanimous"), F.col("inside"))
    iso2 = F.coalesce("iso2", contained_country["iso2"])
    return (
        with_country(names, aliases)
        .join(phrase_matches, "rec_territory", "left")
        .select(
            "rec_territory",
            F.when(F.col("iso2").isNotNull(), "exact")
            .when(F.col("unanimous"), "contained")
            .when(~F.col("unanimous"), "ambiguous")
            .otherwise("none")
            .alias("match"),
            iso2.alias("iso2"),
            F.coalesce("country_name", contained_country["country_name"]).alias(
                "country_name"
            ),
            flag(iso2).alias("flag"),
        )
    )


def _materialize_distinct_names(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize distinct names so the optimizer cannot push name processing down to every row."""
    return materialize_fn(df.select("rec_territory").distinct())
