"""Alias tables that map country name variants to ISO codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.names import name_key, without_accents

# Common English spellings that differ from the Java runtime's name for the country.
ALTERNATE_SPELLINGS = {
    "AE": ("UAE",),
    "CD": ("DRC", "DR Congo", "Democratic Republic of the Congo"),
    "CG": ("Congo", "Republic of the Congo"),
    "CI": ("Ivory Coast",),
    "CN": ("Mainland China",),
    "CV": ("Cabo Verde",),
    "CZ": ("Czech Republic",),
    "GB": ("UK", "Great Britain"),
    "HK": ("Hong Kong",),
    "KR": ("S. Korea", "Republic of Korea"),
    "MM": ("Myanmar", "Burma"),
    "MO": ("Macao", "Macau"),
    "PS": ("Palestine",),
    "RU": ("Russian Federation",),
    "SZ": ("Swaziland",),
    "TL": ("East Timor",),
    "TR": ("Turkey", "Türkiye"),
    "US": ("US", "USA", "United States of America"),
    "VA": ("Holy See", "Vatican"),
}


def aliases_from_spellings(spellings: DataFrame) -> DataFrame:
    """Build an alias table from rows of ``iso2``, ``country_name`` and ``spelling``.

    Ambiguous keys that map to more than one country are dropped.
    """
    return (
        spellings.groupBy(name_key(F.col("spelling")).alias("name_key"))
        .agg(
            F.min("iso2").alias("iso2"),
            F.min("country_name").alias("country_name"),
            F.max("iso2").alias("last_iso2"),
        )
        .where((F.col("name_key") != "") & (F.col("iso2") == F.col("last_iso2")))
        .drop("last_iso2")
    )


def build_iso_aliases(
    spark: SparkSession, languages: Sequence[str] = ("en",)
) -> DataFrame:
    """Build aliases for all ISO 3166 countries from the Java runtime's locale data.

    Includes variants of each name with accents removed and with ``&`` and ``St.`` expanded.
    """
    locale = spark._jvm.java.util.Locale
    display_locales = [locale.forLanguageTag(language) for language in languages]
    rows = []
    for iso2 in locale.getISOCountries():
        country = locale.forLanguageTag(f"und-{iso2}")
        names = [country.getDisplayCountry(language) for language in display_locales]
        rows += [
            (iso2, names[0], name)
            for name in (*names, *ALTERNATE_SPELLINGS.get(iso2, ()))
        ]

    name = F.col("name")
    expanded_name = F.replace(
        F.replace(name, F.lit("&"), F.lit("and")), F.lit("St."), F.lit("Saint")
    )
    variants = F.array(
        name, expanded_name, without_accents(name), without_accents(expanded_name)
    )
    countries = spark.createDataFrame(
        rows, "iso2 string, country_name string, name string"
    )
    return aliases_from_spellings(countries.withColumn("spelling", F.explode(variants)))
