"""Cluster territories by the shape of their recent case curves, independent of scale."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.series import counts_by_age
from tallywatch.schemas import DECIMAL_TYPE, SERIES_KEY
from tallywatch.session import run_concurrently
from tallywatch.sources.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
N_INITIALIZATIONS = 4


def curve_shapes(snapshot: DataFrame, days: int = 14) -> DataFrame:
    """Compute the ``shape`` of each series with cases and a row for all ``days`` days before today.

    The shape is the daily cumulative fraction of the period's total ``cases``. Negative counts are
    treated as 0. Series whose total overflows are dropped.
    """
    daily_count = F.greatest("new_cases", F.lit(0).cast(DECIMAL_TYPE))
    running_totals = [
        F.try_sum(F.when(F.col("age") >= age, daily_count))
        for age in range(days, 0, -1)
    ]
    total_cases = F.col("cases").cast("double")
    return (
        counts_by_age(snapshot)
        .where(F.col("age").between(1, days))
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("n_days"), F.array(*running_totals).alias("sums"))
        .withColumn("cases", F.element_at("sums", -1))
        .where((F.col("n_days") == days) & (F.col("cases") > 0))
        .withColumn(
            "shape",
            F.transform("sums", lambda cumsum: cumsum.cast("double") / total_cases),
        )
        .select(*SERIES_KEY, "cases", "shape")
    )


def cluster_curves(
    snapshot: DataFrame, n_clusters: int = 4, days: int = 14
) -> DataFrame:
    """Assign a k-means ``cluster`` to each series from :func:`curve_shapes`.

    Clusters are numbered by trend, from the fastest declining (0) to the fastest growing.
    """
    shapes = materialize(curve_shapes(snapshot, days))
    shapes = shapes.withColumn("features", array_to_vector("shape"))
    # MLlib fails when asked for more clusters than there are distinct points.
    k = shapes.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        return shapes.select(*SERIES_KEY, "cases", F.lit(0).alias("cluster"))
    estimators = [KMeans(k=k, seed=seed, tol=1e-3) for seed in range(N_INITIALIZATIONS)]
    models = run_concurrently(
        snapshot.sparkSession, *[partial(kmeans.fit, shapes) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # The earlier the cases occur, the larger the area under the cumulative curve.
    areas = np.sum(best_model.clusterCenters(), axis=1)
    cluster_ranks = np.argsort(np.argsort(-areas)).tolist()
    return best_model.transform(shapes).select(
        *SERIES_KEY, "cases", F.lit(cluster_ranks)[F.col("prediction")].alias("cluster")
    )
