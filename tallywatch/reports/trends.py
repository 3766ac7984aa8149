"""Time series reports: running totals, rollups and growth rates.

Rows are first aggregated to one per series and date, so a series' window size is bounded by the
number of dates regardless of its input row count. Sums and differences return null on overflow.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.cells import sum_totals, total
from tallywatch.functions.clock import utc_date
from tallywatch.operators.series import counts_by_age, compute_daily_counts
from tallywatch.schemas import SERIES_KEY


def compute_running_totals(snapshot: DataFrame) -> DataFrame:
    """Compute daily counts, running totals, rolling 7-day sums and week-over-week ratios per series."""
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")

    def sum_cases(start: int, end: int) -> Column:
        return sum_totals("new_cases", day_window.rangeBetween(start, end))

    return (
        compute_daily_counts(snapshot)
        .withColumn("day_no", F.unix_date("rec_dt"))
        .select(
            *SERIES_KEY,
            "rec_dt",
            "new_cases",
            sum_cases(Window.unboundedPreceding, 0).alias("running_total"),
            sum_cases(-6, 0).alias("week_cases"),
            sum_cases(-13, -7).alias("prior_week_cases"),
        )
        .withColumn("week_ratio", _safe_divide("week_cases", "prior_week_cases"))
    )


def compute_weekly_totals(snapshot: DataFrame) -> DataFrame:
    """Sum cases per territory and week (starting Monday), with subtotals per week and per sheet.

    Each week's dates are encoded as a 7-bit mask to avoid a distinct count in the subtotals.
    """
    weekday = F.weekday("rec_dt")
    territory_weeks = snapshot.groupBy(
        "sheet_id", F.date_sub("rec_dt", weekday).alias("week_start"), "rec_territory"
    ).agg(
        total("rec_value").alias("cases"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), weekday)).alias("weekdays"),
        F.max(F.col("rec_value") > 0).alias("affected"),
    )
    grouping_sets = [
        ["sheet_id", "week_start", "rec_territory"],
        ["sheet_id", "week_start"],
        ["sheet_id"],
    ]
    level = (
        F.when(F.grouping("week_start") == 1, "sheet")
        .when(F.grouping("rec_territory") == 1, "week")
        .otherwise("territory")
    )
    totals = territory_weeks.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.alias("level"),
        sum_totals("cases").alias("cases"),
        F.bit_count(F.bit_or("weekdays")).cast("bigint").alias("n_weekdays"),
        F.count_distinct(F.when(F.col("affected"), F.col("rec_territory"))).alias(
            "n_affected"
        ),
    )
    # Sheet and week subtotals both have a null territory, so they share a window partition.
    # The sheet's date count is the sum of its weekly date counts.
    n_week_dates = F.when(F.col("level") == "week", F.col("n_weekdays"))
    n_sheet_dates = F.sum(n_week_dates).over(Window.partitionBy(*SERIES_KEY))
    n_dates = F.when(F.col("level") == "sheet", n_sheet_dates).otherwise(
        F.col("n_weekdays")
    )
    return totals.select(
        "level", *grouping_sets[0], "cases", n_dates.alias("n_dates"), "n_affected"
    )


def get_daily_top_territories(snapshot: DataFrame, places: int = 10) -> DataFrame:
    """Return the top territories by new cases per sheet and date, with their share of the total."""
    sheet_day_key = ["sheet_id", "rec_dt"]
    counts = compute_daily_counts(snapshot).where(F.col("new_cases") > 0)
    rank_window = Window.partitionBy(*sheet_day_key).orderBy(
        F.desc("new_cases"), "rec_territory"
    )
    # Spark pushes the rank limit down to each task, before the window's shuffle.
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    top_territories = ranked.where(F.col("place") <= places)
    daily_totals = counts.groupBy(*sheet_day_key).agg(
        sum_totals("new_cases").alias("all_cases")
    )
    return top_territories.join(daily_totals, sheet_day_key).select(
        *sheet_day_key,
        "place",
        "rec_territory",
        "new_cases",
        _safe_divide("new_cases", "all_cases").alias("share"),
    )


def fit_exponential_growth(
    snapshot: DataFrame, lookback_days: int = 14, min_points: int = 5
) -> DataFrame:
    """Fit an exponential trend to each series' positive counts in the ``lookback_days`` before today.

    ``daily_factor`` is the daily growth factor, and ``trend_today`` is today's predicted count.
    """
    log_cases = F.log(F.col("new_cases").cast("double"))
    day_offset = -F.col("age")
    return (
        counts_by_age(snapshot)
        .where(F.col("age").between(1, lookback_days) & (F.col("new_cases") > 0))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_points"),
            F.exp(F.regr_slope(log_cases, day_offset)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_cases, day_offset)).alias("trend_today"),
        )
        .where(F.col("n_points") >= min_points)
    )


def compute_daily_deltas(home_history: DataFrame) -> DataFrame:
    """Compute daily new cases, deaths, recoveries and tests from the home tab's running totals.

    Each day's last stored row is compared with the last row of the previous day with data.
    """
    cumulative_cols = ("cases", "deaths", "recovered", "tested")
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    return (
        home_history.groupBy(*SERIES_KEY, utc_date("ts").alias("day"))
        .agg(F.max(F.struct("ts", "id", *cumulative_cols)).alias("closing"))
        .select(*SERIES_KEY, "day", "closing.*")
        .select(
            *SERIES_KEY,
            "day",
            "cases",
            "deaths",
            *[
                F.try_subtract(col, F.lag(col).over(day_window)).alias(f"new_{col}")
                for col in cumulative_cols
            ],
            F.datediff("day", F.lag("day").over(day_window)).alias("gap_days"),
            _safe_divide("deaths", "cases").alias("fatality_rate"),
        )
    )


def _safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, since decimals keep only six places. Return null unless denominator > 0."""
    return F.when(
        F.col(denominator) > 0,
        F.col(numerator).cast("double") / F.col(denominator).cast("double"),
    )
