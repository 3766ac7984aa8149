"""Data quality reports: constraint violations, inconsistent metrics and likely data entry errors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import zero_if_null
from tallywatch.operators.skew import skew_aware_join, lower_median
from tallywatch.schemas import (
    CELL_KEY,
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
    DAILY_HISTORY_KEY,
    HOME_SNAPSHOT,
    LEDGER,
    MEASURES,
    DECIMAL_TYPE,
    SERIES_KEY,
    Table,
)
from tallywatch.sources.scratch import materialize


def find_constraint_violations(
    daily_snapshot: DataFrame,
    daily_history: DataFrame,
    ledger: DataFrame,
    home_snapshot: DataFrame,
) -> DataFrame:
    """Return duplicate keys, duplicate history tuples and null values, with their row counts."""
    n_rows = F.count("*")
    is_null = F.col("rec_value").isNull()
    n_occurrences = F.col("count")
    n_duplicate_rows = F.when(n_rows > 1, n_rows)

    def check_table(
        table: Table, df: DataFrame, **violation_counts: Column
    ) -> DataFrame:
        return (
            df.groupBy(*CELL_KEY)
            .agg(_build_rule_map(violation_counts).alias("offenders"))
            .select(*CELL_KEY, F.explode("offenders").alias("rule", "n_rows"))
            .where(F.col("n_rows") > 0)
            .select(F.lit(table.name).alias("table_name"), "rule", *CELL_KEY, "n_rows")
        )

    violation_dfs = [
        check_table(
            DAILY_SNAPSHOT,
            daily_snapshot,
            repeated_key=n_duplicate_rows,
            null_value=F.count_if(is_null),
        ),
        check_table(
            DAILY_HISTORY,
            daily_history.groupBy(*DAILY_HISTORY_KEY)
            .count()
            .where(is_null | (n_occurrences > 1)),
            repeated_tuple=F.sum(F.when(~is_null, n_occurrences)),
            null_value=F.sum(F.when(is_null, n_occurrences)),
        ),
        check_table(LEDGER, ledger.where(is_null), null_value=n_rows),
        check_table(
            HOME_SNAPSHOT,
            home_snapshot.withColumn("rec_dt", F.lit(None).cast("date")),
            repeated_key=n_duplicate_rows,
        ),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def find_inconsistent_metrics(home_history: DataFrame) -> DataFrame:
    """Return one row per home history row and violated rule, with the discrepancy as ``gap``.

    Unknown metrics are stored as 0, so a 0 is not treated as inconsistent. Gaps that overflow the
    decimal type are also ignored.
    """
    cases, deaths, recovered, severe, tested, active = map(F.col, MEASURES)
    closed_over_cases = F.try_subtract(F.try_add(deaths, recovered), cases)
    gaps_by_rule = {
        "negative": -F.least(*MEASURES),
        "closed_over_cases": closed_over_cases,
        "active_mismatch": F.when(
            active != 0, F.abs(F.try_add(active, closed_over_cases))
        ),
        "severe_over_active": F.when(active > 0, F.try_subtract(severe, active)),
        "cases_over_tested": F.when(tested > 0, F.try_subtract(cases, tested)),
    }
    return (
        home_history.select(
            "id",
            *SERIES_KEY,
            F.explode(_build_rule_map(gaps_by_rule)).alias("rule", "gap"),
        )
        .where(F.col("gap") > 0)
        .select("id", "rule", *SERIES_KEY, "gap")
    )


def compare_tabs(daily_snapshot: DataFrame, home_snapshot: DataFrame) -> DataFrame:
    """Reconcile each territory's cases on the home tab with the sum of its daily counts.

    A sum that overflows is null, as is any verdict that depends on it.
    """
    daily_total = F.col("daily_total")
    home_cases = F.col("home_cases")
    return (
        daily_snapshot.select(*SERIES_KEY, zero_if_null("rec_value").alias("rec_value"))
        .unionByName(
            home_snapshot.select(*SERIES_KEY, "cases"), allowMissingColumns=True
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.try_sum("rec_value").alias("daily_total"),
            F.try_sum("cases").alias("home_cases"),
            F.count("rec_value").alias("n_daily"),
            F.count("cases").alias("n_home"),
        )
        .select(
            *SERIES_KEY,
            daily_total,
            home_cases,
            F.try_subtract(home_cases, daily_total).alias("difference"),
            F.when(F.col("n_home") == 0, "daily_only")
            .when(F.col("n_daily") == 0, "home_only")
            .when(home_cases == daily_total, "equal")
            .when(home_cases > daily_total, "home_higher")
            .when(home_cases < daily_total, "daily_higher")
            .alias("verdict"),
        )
    )


def find_outliers(
    daily_history: DataFrame, min_values: int = 7, mad_threshold: int = 10
) -> DataFrame:
    """Return history rows more than ``mad_threshold`` MADs from the median of their series.

    Zeros represent empty cells and are ignored. The MAD (median absolute deviation) is floored at
    1 so that small changes in a nearly constant series are not flagged.
    """
    nonzero_rows = daily_history.where(F.col("rec_value") != 0)
    value = F.col("rec_value").alias("value")
    value_counts = materialize(
        nonzero_rows.groupBy(*SERIES_KEY, value).agg(F.count("*").alias("n"))
    )
    medians = (
        lower_median(value_counts, SERIES_KEY)
        .where(F.col("n_values") >= min_values)
        .select(*SERIES_KEY, F.col("median").alias("median_value"))
    )
    group_cols = (*SERIES_KEY, "median_value")
    median = F.col("median_value")
    deviation_counts = materialize(
        skew_aware_join(value_counts, medians, SERIES_KEY, "inner")
        .groupBy(
            *group_cols, _saturating_abs_diff(F.col("value"), median).alias("value")
        )
        .agg(F.sum("n").alias("n"))
    )
    series_stats = lower_median(deviation_counts, group_cols).select(
        *group_cols, F.greatest("median", F.lit(1).cast(DECIMAL_TYPE)).alias("spread")
    )
    return (
        skew_aware_join(nonzero_rows, series_stats, SERIES_KEY)
        .where(
            _saturating_abs_diff(F.col("rec_value"), median)
            > F.try_multiply("spread", F.lit(mad_threshold))
        )
        .select("id", *DAILY_HISTORY_KEY, median, "spread")
    )


def _saturating_abs_diff(a: Column, b: Column) -> Column:
    """Return the absolute difference, saturating at the maximum value on overflow."""
    return F.coalesce(F.abs(F.try_subtract(a, b)), F.lit("9" * 32).cast(DECIMAL_TYPE))


def _build_rule_map(results: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(results)), F.array(*results.values()))
