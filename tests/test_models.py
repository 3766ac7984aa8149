"""Evaluate the models against naive baselines on held-out rows and check for data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.functions.clock import utc_date
from tallywatch.models.curves import cluster_curves
from tallywatch.models.forecast import forecast_yesterday
from tallywatch.models.nowcast import nowcast_latest
from tallywatch.models.retraction import score_recent_posts
from tallywatch.queries import estimates
from tallywatch.queries.sql import statement
from tallywatch.schemas import (
    CELL_KEY,
    DAILY_HISTORY,
    DAILY_SNAPSHOT,
    LEDGER,
    DECIMAL_TYPE,
    SERIES_KEY,
)
from tallywatch.sources.tables import read_table, read_tables
from tests.helpers import (
    TODAY,
    assert_matches_sql,
    utc_timestamp,
    make_df,
    rows,
    run_sql,
)


def levels(df, *columns):
    return np.log1p(np.maximum(np.array(rows(df, *columns), dtype=float), 0)).T


def collect_scores_by_key(df, score_col, *key_cols):
    return {row[1:]: row[0] for row in rows(df, score_col, *key_cols)}


def perturb_values(df, cells_df, condition):
    """Divide `rec_value` by 3 in rows that match a cell key in `cells_df` and satisfy `condition`."""
    target_keys_df = cells_df.select(*CELL_KEY, F.lit(True).alias("hit")).distinct()
    flagged_df = df.join(target_keys_df, list(CELL_KEY), "left")
    value = F.col("rec_value")
    perturbed_value = F.when(
        F.col("hit") & condition, (value / 3).cast(DECIMAL_TYPE)
    ).otherwise(value)
    return flagged_df.withColumn("rec_value", perturbed_value).select(*df.columns)


def make_time_series_df(counts_by_name):
    facts = [
        (1, utc_timestamp("12:00"), TODAY - timedelta(days=days_ago), name, count)
        for name, counts in counts_by_name.items()
        for days_ago, count in enumerate(reversed(counts), 1)
    ]
    return make_df(DAILY_SNAPSHOT, facts)


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
@pytest.mark.parametrize(
    ("query", "learned", "rest"),
    [
        (estimates.forecast_counts, "predicted", "forecast_targets"),
        (estimates.nowcast_counts, "predicted", "nowcast_targets"),
        (estimates.retraction_risk, "risk", "recent_post_outcomes"),
    ],
)
def test_scored_rows_match_reference_sql(request, spark, tables, query, learned, rest):
    data_dir = request.getfixturevalue(tables)
    scored_df = query(spark, data_dir)
    assert_matches_sql(scored_df.drop(learned), rest, data_dir)
    assert all(0 <= value < np.inf for (value,) in rows(scored_df, learned))


def test_forecast_outperforms_previous_day_baseline(spark, medium_dir):
    snapshot_df = read_table(spark, medium_dir, DAILY_SNAPSHOT)
    forecast_df = forecast_yesterday(snapshot_df)
    baseline_df = snapshot_df.groupBy(
        *SERIES_KEY, F.date_add("rec_dt", 1).alias("rec_dt")
    ).agg(F.coalesce(F.sum("rec_value"), F.lit(0)).alias("naive"))
    joined_df = forecast_df.join(baseline_df, list(CELL_KEY))
    actual, predicted, naive = levels(joined_df, "actual", "predicted", "naive")
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(naive - actual).mean()

    perturbed_df = forecast_yesterday(
        perturb_values(snapshot_df, forecast_df, F.lit(True))
    )
    assert collect_scores_by_key(perturbed_df, "predicted", *CELL_KEY) == pytest.approx(
        collect_scores_by_key(forecast_df, "predicted", *CELL_KEY)
    )


def test_nowcast_outperforms_early_value_baseline(spark, medium_dir):
    history_df = read_table(spark, medium_dir, DAILY_HISTORY)
    nowcast_df = nowcast_latest(history_df)
    actual, *predictions = levels(
        nowcast_df, "settled_value", "predicted", "early_value"
    )
    error, naive_error = (
        np.minimum((predicted - actual) ** 2, 1).mean() for predicted in predictions
    )
    assert error <= 0.9 * naive_error

    perturbed_df = nowcast_latest(
        perturb_values(history_df, nowcast_df, utc_date("ts") > F.col("rec_dt"))
    )
    assert collect_scores_by_key(perturbed_df, "predicted", *CELL_KEY) == pytest.approx(
        collect_scores_by_key(nowcast_df, "predicted", *CELL_KEY)
    )


def test_retracted_posts_have_higher_risk_scores(spark, medium_dir):
    ledger_df, snapshot_df = read_tables(spark, medium_dir, LEDGER, DAILY_SNAPSHOT)
    scored_df = score_recent_posts(ledger_df, snapshot_df)
    retracted, risk = np.array(rows(scored_df, "retracted", "risk"), dtype=float).T
    assert (risk[retracted == 1][:, None] > risk[retracted == 0]).mean() >= 0.75

    cells_df = ledger_df.join(scored_df.select(F.col("post_id").alias("id")), "id")
    perturbed_df = score_recent_posts(
        ledger_df, perturb_values(snapshot_df, cells_df, F.lit(True))
    )
    assert collect_scores_by_key(perturbed_df, "risk", "post_id") == pytest.approx(
        collect_scores_by_key(scored_df, "risk", "post_id")
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, medium_dir):
    shapes = run_sql(statement("curve_shapes"), medium_dir)
    clusters = collect_scores_by_key(
        estimates.curve_clusters(spark, medium_dir), "cluster", *SERIES_KEY, "cases"
    )
    assert len(clusters) == len(shapes)
    points = np.array(shapes["shape"].to_pylist())
    assignments = np.array(
        [clusters[series] for series in rows(shapes, *SERIES_KEY, "cases")]
    )
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.35 * total_sum_of_squares
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == assignments
    ).mean() >= 0.97


def test_clusters_group_by_shape_and_are_ordered_from_declining_to_rising():
    counts_by_name = {
        "fading": [2**n for n in range(14, 0, -1)],
        "flat": [1] * 14,
        "flat and large": [1_000] * 14,
        "rising": [None, -5, *[2**n for n in range(12)]],
        "too short": [1] * 13,
        "no cases": [0] * 14,
    }
    clusters = dict(
        rows(
            cluster_curves(make_time_series_df(counts_by_name)),
            "rec_territory",
            "cluster",
        )
    )
    assert clusters == {"fading": 0, "flat": 1, "flat and large": 1, "rising": 2}


@pytest.mark.parametrize(
    "days", [8, 9, 12], ids=["no training", "one example", "no variation"]
)
def test_constant_series_forecasts_same_value(days):
    [(predicted,)] = rows(
        forecast_yesterday(make_time_series_df({"Avia": [6] * days})), "predicted"
    )
    assert predicted == pytest.approx(6)
