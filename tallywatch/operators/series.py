"""Views of the daily snapshot shared by reports and models.

A *series* is one territory of one sheet.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import total
from tallywatch.functions.clock import utc_date
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import CELL_KEY, SHEET_KEY


def compute_daily_counts(snapshot: DataFrame) -> DataFrame:
    """Sum values per series and date as ``new_cases``. Nulls count as 0; overflow yields null."""
    return snapshot.groupBy(*CELL_KEY).agg(total("rec_value").alias("new_cases"))


def counts_by_age(snapshot: DataFrame) -> DataFrame:
    """Return :func:`compute_daily_counts` with ``age``, in days before the sheet's latest poll."""
    latest_poll_dates = snapshot.groupBy("sheet_id").agg(
        utc_date(F.max("poll_ts")).alias("today")
    )
    return (
        skew_aware_join(compute_daily_counts(snapshot), latest_poll_dates, SHEET_KEY)
        .withColumn("age", F.datediff("today", "rec_dt"))
        .drop("today")
    )


def filter_completed_days(snapshot: DataFrame) -> DataFrame:
    """Keep snapshot rows with a non-null value and a date before the UTC day of their poll."""
    return snapshot.where(
        F.col("rec_value").isNotNull() & (F.col("rec_dt") < utc_date("poll_ts"))
    )


def get_current_values(snapshot: DataFrame) -> DataFrame:
    """Return each cell's ``current_value``, taking the maximum if its territory is duplicated."""
    return snapshot.groupBy(*CELL_KEY).agg(F.max("rec_value").alias("current_value"))
