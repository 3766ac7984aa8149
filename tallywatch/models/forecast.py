"""Forecast a territory's daily count from the preceding week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.cells import log_count
from tallywatch.models.fitting import clamp, clamped_log_diff, predict_count
from tallywatch.operators.series import counts_by_age
from tallywatch.schemas import DECIMAL_TYPE, SERIES_KEY

DAYS_PER_WEEK = 7


def forecast_yesterday(snapshot: DataFrame) -> DataFrame:
    """Return each series' ``actual`` and ``predicted`` count for its sheet's last completed day.

    Only series with rows for all seven preceding days are included. A single model, trained on the
    earlier days of all series, predicts a day's deviation from the trailing seven-day median using
    lag and day-of-week features.
    """
    by_date = Window.partitionBy(*SERIES_KEY).orderBy("rec_dt")
    lagged_levels = F.array(
        *[F.lag("level", lag).over(by_date) for lag in range(1, DAYS_PER_WEEK + 1)]
    )
    daily_counts = (
        counts_by_age(snapshot)
        .where(F.col("age") >= 1)
        .withColumn("level", log_count("new_cases"))
        .withColumns(
            {
                "week": lagged_levels,
                "week_from": F.lag("rec_dt", DAYS_PER_WEEK).over(by_date),
            }
        )
        .where(F.datediff("rec_dt", "week_from") == DAYS_PER_WEEK)
        .withColumn("usual", F.sort_array("week")[DAYS_PER_WEEK // 2])
    )
    baseline = F.col("usual")
    lag_features = [
        clamp(F.col("week")[day] - baseline, -1, 1) for day in range(DAYS_PER_WEEK)
    ]
    # Scale day-of-week effects by the baseline: a series near 0 cannot dip on weekends.
    scale = clamp(baseline, 0, 2)
    weekday_features = [
        F.when(F.weekday("rec_dt") == day, scale).otherwise(0.0)
        for day in range(DAYS_PER_WEEK)
    ]
    labeled_df = daily_counts.withColumns(
        {
            "training": F.col("age") > 1,
            "label": clamped_log_diff(baseline, F.col("level")),
        }
    )
    actual = F.greatest("new_cases", F.lit(0).cast(DECIMAL_TYPE))
    return predict_count(labeled_df, baseline, lag_features + weekday_features).select(
        *SERIES_KEY, "rec_dt", actual.alias("actual"), "predicted"
    )
