"""Cross-sheet consensus counts per country and day, and trust weights for each sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import log_count
from tallywatch.functions.names import name_key
from tallywatch.operators.series import filter_completed_days
from tallywatch.operators.skew import (
    skew_aware_join,
    broadcast_if_few_rows,
    lower_median,
)
from tallywatch.schemas import SHEET_KEY
from tallywatch.sources.scratch import materialize

COUNTRY_DAY_KEY = ("iso2", "rec_dt")

# Added to a sheet's mean squared error to cap the weight of a zero-error sheet at 100.
ERROR_FLOOR = 0.01


def get_country_counts(snapshot: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the maximum ``value`` per sheet, country and completed day across all spellings."""
    keyed = filter_completed_days(snapshot).withColumn(
        "name_key", name_key(F.col("rec_territory"))
    )
    return (
        skew_aware_join(keyed, aliases, ["name_key"], "inner")
        .groupBy("sheet_id", *COUNTRY_DAY_KEY)
        .agg(F.max("rec_value").alias("value"))
    )


def compute_median_counts(counts: DataFrame) -> DataFrame:
    """Compute the range, median and number of sheets at the median for each country and day."""
    histogram = materialize(
        counts.groupBy(*COUNTRY_DAY_KEY, "value").agg(F.count("*").alias("n"))
    )
    min_max = histogram.groupBy(*COUNTRY_DAY_KEY).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    return (
        lower_median(histogram, COUNTRY_DAY_KEY)
        .join(min_max, list(COUNTRY_DAY_KEY))
        .select(
            *COUNTRY_DAY_KEY,
            F.col("n_values").alias("n_sheets"),
            "min_value",
            F.col("median").alias("median_value"),
            "max_value",
            F.col("n_at_median").alias("n_agree"),
        )
    )


def compute_trust_weights(counts: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively weight each sheet by inverse mean squared error against the weighted consensus.

    Counts are compared on a log scale, and only for country-days reported by at least two sheets.
    """
    log_value, weight = F.col("x"), F.col("weight")
    log_counts = materialize(
        counts.select("sheet_id", *COUNTRY_DAY_KEY, log_count("value").alias("x"))
    )
    n_country_days = log_counts.select(*COUNTRY_DAY_KEY).distinct().count()

    def update_weights(weighted_counts: DataFrame) -> DataFrame:
        consensus = (
            weighted_counts.groupBy(*COUNTRY_DAY_KEY)
            .agg(
                (F.sum(weight * log_value) / F.sum(weight)).alias("consensus"),
                F.count("*").alias("n"),
            )
            .where(F.col("n") > 1)
        )
        mse = F.avg(F.pow(log_value - F.col("consensus"), 2))
        return materialize(
            skew_aware_join(
                log_counts,
                broadcast_if_few_rows(consensus, n_country_days),
                COUNTRY_DAY_KEY,
                "inner",
            )
            .groupBy("sheet_id")
            .agg(
                F.count("*").alias("n_claims"),
                (1 / (ERROR_FLOOR + mse)).alias("weight"),
            )
        )

    weights = update_weights(log_counts.withColumn("weight", F.lit(1.0)))
    for _ in range(iterations - 1):
        weights = update_weights(skew_aware_join(log_counts, weights, SHEET_KEY))
    return weights
