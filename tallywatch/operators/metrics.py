"""Parse tabs with measures at fixed positions, such as the home tab, into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import is_blank, read_count
from tallywatch.functions.packing import pack, unpack
from tallywatch.schemas import GRID_ROW_KEY, POLL_KEY
from tallywatch.settings import HOME_LAYOUT, MetricsLayout


def select_metric_cells(
    grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Select the territory and the raw text of each measure from rows that have a territory.

    A blank or ``0`` territory is treated as missing. Label and totals rows are indistinguishable
    from territory rows and are kept, as are duplicates.
    """
    return grid.where(_names_territory(layout)).select(
        *GRID_ROW_KEY,
        F.get("cells", layout.territory_position).alias("rec_territory"),
        *[
            F.get("cells", measure.position).alias(measure.name)
            for measure in layout.measures
        ],
    )


def parse_measures(
    raw_metrics: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Parse the measures from :func:`select_metric_cells` as numbers."""
    return raw_metrics.withColumns(
        {
            measure.name: read_count(F.col(measure.name), measure.ignore)
            for measure in layout.measures
        }
    )


def parse_metrics_rows(
    grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Return one typed row per grid row that has a territory, dropping duplicates."""
    return parse_measures(select_metric_cells(grid, layout).distinct(), layout)


def get_metrics_row_spans(
    grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Return each version of each metrics row, with the ``first_ts`` and ``last_ts`` it was polled.

    Most rows duplicate the previous poll, so raw text is deduplicated before shuffling or parsing.
    """
    col_names = ["rec_territory", *[measure.name for measure in layout.measures]]
    unpacked_cols = [
        F.get(unpack(F.col("texts")), i).alias(name) for i, name in enumerate(col_names)
    ]
    spans = (
        select_metric_cells(grid, layout)
        .select(*GRID_ROW_KEY, pack(F.array(*col_names)).alias("texts"))
        .groupBy("sheet_id", "row_idx", "texts")
        .agg(F.min("poll_ts").alias("first_ts"), F.max("poll_ts").alias("last_ts"))
        .select("sheet_id", "row_idx", *unpacked_cols, "first_ts", "last_ts")
    )
    return parse_measures(spans, layout)


def count_metrics_rows(
    grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Count the metrics rows in each poll as ``n_rows``, which may be 0."""
    metrics_row_idx = F.when(_names_territory(layout), F.col("row_idx"))
    return grid.groupBy(*POLL_KEY).agg(
        F.count_distinct(metrics_row_idx).alias("n_rows")
    )


def _names_territory(layout: MetricsLayout) -> Column:
    territory = F.get("cells", layout.territory_position)
    return (
        (F.col("row_idx") >= layout.first_row)
        & ~is_blank(territory)
        & (territory != "0")
    )
