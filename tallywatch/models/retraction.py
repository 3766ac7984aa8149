"""Predict which posts will be revised down, as a finer-grained check than burst suppression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import log_count
from tallywatch.functions.clock import utc_date
from tallywatch.models.fitting import clamp, predict_probability, with_peer_mean
from tallywatch.operators.series import get_current_values, filter_completed_days
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import CELL_KEY, SERIES_KEY, SHEET_KEY
from tallywatch.sources.scratch import materialize

# Retraction rate assumed for a sheet until it has enough history of its own.
PRIOR_RETRACTION_RATE = 0.05


def label_retracted_posts(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return positive posts for completed days, flagged ``retracted`` if the value is now lower."""
    current_values = get_current_values(filter_completed_days(snapshot))
    return (
        skew_aware_join(
            ledger.where(F.col("rec_value") > 0), current_values, CELL_KEY, "inner"
        )
        .withColumn("retracted", F.col("current_value") < F.col("rec_value"))
        .drop("current_value")
    )


def score_recent_posts(
    ledger: DataFrame, snapshot: DataFrame, recent_days: int = 2
) -> DataFrame:
    """Score the retraction ``risk`` of the labeled posts from each sheet's most recent days.

    The model is trained on posts from earlier days. Features include the sheet's retraction rate,
    the posted value and its deviation from the series' baseline. Group means use no posts from
    after the training period.
    """
    posts = materialize(label_retracted_posts(ledger, snapshot))
    latest_dates = posts.groupBy("sheet_id").agg(F.max("rec_dt").alias("latest_dt"))
    log_value = log_count("rec_value")
    labeled_df = skew_aware_join(posts, latest_dates, SHEET_KEY).withColumns(
        {
            "training": F.datediff("latest_dt", "rec_dt") >= recent_days,
            "label": F.col("retracted").cast("double"),
        }
    )
    prior_rate = F.lit(PRIOR_RETRACTION_RATE)
    labeled_df = with_peer_mean(
        labeled_df, "record", SHEET_KEY, F.col("label"), prior_rate, prior_weight=10
    )
    labeled_df = with_peer_mean(
        labeled_df, "usual", SERIES_KEY, log_value, log_value, prior_weight=0.5
    )
    deviation = log_value - F.col("usual")
    features = [
        F.log("record"),
        clamp(log_value, 0, 3),
        clamp(deviation, -3, 3),
        clamp(deviation, 1.5, 3.5),
        F.col("rec_dt") != utc_date("ts"),
    ]
    return predict_probability(labeled_df, features).select(
        F.col("id").alias("post_id"),
        "sheet_id",
        "retracted",
        F.col("chance").alias("risk"),
    )
