"""Entity resolution queries for country spellings, renamed territories and duplicate sheets."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import countries
from tallywatch.reports import consensus, copies, renames
from tallywatch.schemas import (
    COUNTRY_ALIASES,
    DAILY_GRID,
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
)
from tallywatch.sources.tables import read_table, read_tables


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the hashtag, country and flag for each territory spelling in the history."""
    return countries.summarize_spellings(
        *read_tables(spark, data_dir, DAILY_HISTORY, COUNTRY_ALIASES)
    )


def fuzzy_country_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled territories to countries when the exact lookup finds no flag."""
    return countries.find_nearest_aliases(
        *read_tables(spark, data_dir, DAILY_HISTORY, COUNTRY_ALIASES)
    )


def match_country_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each spelling to a country, including matches within longer or decorated names."""
    tables = read_tables(spark, data_dir, DAILY_HISTORY, COUNTRY_ALIASES)
    return countries.find_countries_in_names(*tables)


def country_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's median daily count and its spread across sheets."""
    return consensus.compute_median_counts(_read_country_counts(spark, data_dir))


def sheet_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each sheet by how closely its country counts agree with those of trusted sheets."""
    return consensus.compute_trust_weights(_read_country_counts(spark, data_dir))


def territory_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each territory to its current name, following renames transitively."""
    return renames.group_renamed_territories(read_table(spark, data_dir, DAILY_GRID))


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sheets that mirror each other, directly or transitively."""
    snapshot = read_table(spark, data_dir, DAILY_SNAPSHOT)
    return copies.cluster_mirrors(snapshot, copies.find_mirror_pairs(snapshot))


def similar_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate sheets and return one match for each."""
    return copies.find_near_duplicates(read_table(spark, data_dir, DAILY_SNAPSHOT))


def _read_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus.get_country_counts(
        *read_tables(spark, data_dir, DAILY_SNAPSHOT, COUNTRY_ALIASES)
    )
