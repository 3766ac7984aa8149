"""Nowcast the value that a same-day count will have after late corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import log_count
from tallywatch.functions.clock import utc_date
from tallywatch.models.fitting import (
    clamp,
    clamped_log_diff,
    predict_count,
    with_peer_mean,
)
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import CELL_KEY, SERIES_KEY, SHEET_KEY
from tallywatch.sources.scratch import materialize


def get_settled_cells(daily_history: DataFrame, settling_days: int = 2) -> DataFrame:
    """Return the cells that had a positive same-day count and whose settling period has ended.

    ``early_value`` is the latest value as of the end of the cell's date, and ``settled_value`` is
    the latest as of the end of the settling period.
    """
    non_null_history = daily_history.where(F.col("rec_value").isNotNull())

    def get_value_as_of(offset_days: int) -> Column:
        within_cutoff = F.datediff(utc_date("ts"), "rec_dt") <= offset_days
        return F.max(F.when(within_cutoff, F.struct("ts", "id", "rec_value")))[
            "rec_value"
        ]

    cells = non_null_history.groupBy(*CELL_KEY).agg(
        get_value_as_of(0).alias("early_value"),
        get_value_as_of(settling_days).alias("settled_value"),
    )
    last_seen = non_null_history.groupBy("sheet_id").agg(
        utc_date(F.max("ts")).alias("last_seen")
    )
    return (
        skew_aware_join(cells.where(F.col("early_value") > 0), last_seen, SHEET_KEY)
        .where(F.datediff("last_seen", "rec_dt") > settling_days)
        .drop("last_seen")
    )


def nowcast_latest(daily_history: DataFrame, settling_days: int = 2) -> DataFrame:
    """Return the cells for each sheet's latest settled date with their ``predicted`` settled value.

    The model is trained on earlier dates. It captures each sheet's average correction and the
    tendency of counts far above their series' baseline to be revised down.
    """
    cells = materialize(get_settled_cells(daily_history, settling_days))
    latest_dates = cells.groupBy("sheet_id").agg(F.max("rec_dt").alias("latest_dt"))
    log_early = log_count("early_value")
    log_settled = log_count("settled_value")
    labeled_df = skew_aware_join(cells, latest_dates, SHEET_KEY).withColumns(
        {
            "training": F.col("rec_dt") < F.col("latest_dt"),
            "label": clamped_log_diff(log_early, log_settled),
        }
    )
    labeled_df = with_peer_mean(
        labeled_df, "sheet_habit", SHEET_KEY, F.col("label"), F.lit(0.0), prior_weight=3
    )
    labeled_df = with_peer_mean(
        labeled_df, "usual", SERIES_KEY, log_settled, log_early, prior_weight=0.1
    )
    deviation = log_early - F.col("usual")
    features = [
        F.col("sheet_habit"),
        clamp(log_early, 0, 2),
        clamp(deviation, -1, 1),
        clamp(deviation, 1.5, 2.5),
    ]
    return predict_count(labeled_df, log_early, features).select(
        *CELL_KEY, "early_value", "settled_value", "predicted"
    )
