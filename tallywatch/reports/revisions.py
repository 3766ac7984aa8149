"""Reports on how values changed between polls, between days and across the stored history.

Sums and differences return null on overflow.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.cells import sum_totals
from tallywatch.functions.clock import utc_date
from tallywatch.functions.packing import pack, unpack
from tallywatch.operators.comparison import compare_with_previous
from tallywatch.operators.daily import (
    DailyPolls,
    inspect_polls,
    is_accepted,
    extract_territory_lines,
    unpivot,
)
from tallywatch.operators.metrics import select_metric_cells, parse_measures
from tallywatch.operators.skew import (
    skew_aware_join,
    add_row_number,
    apply_per_key,
    find_consecutive_poll_runs,
    previous,
    sequence_polls,
)
from tallywatch.schemas import (
    CELL_KEY,
    DAILY_HISTORY_KEY,
    GRID_ROW_KEY,
    POLL_KEY,
    SERIES_KEY,
    SHEET_KEY,
)
from tallywatch.settings import DAILY_LAYOUT, HOME_LAYOUT, DailyLayout, MetricsLayout
from tallywatch.sources.scratch import materialize


def build_change_feed(grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT) -> DataFrame:
    """Return cells ``added``, ``removed``, ``raised`` or ``lowered`` since the sheet's previous poll.

    Lines are compared as text first, followed by the cells of the territories that changed. Only
    cells that may differ are parsed and summed.
    """
    polls = inspect_polls(grid, layout).where(is_accepted()).select(*POLL_KEY, "dates")
    territory_lines = extract_territory_lines(
        grid.select(*GRID_ROW_KEY, "cells"), layout
    )
    lines = compare_with_previous(
        territory_lines.withColumn("counts", pack(F.col("counts"))), polls
    )
    all_poll_times = F.array_union("before", "at")
    changed_poll_times = F.array_except(
        all_poll_times, F.array_intersect("before", "at")
    )
    changed_series = (
        lines.select(
            *SERIES_KEY, "block", F.explode(changed_poll_times).alias("poll_ts")
        )
        .groupBy(*SERIES_KEY, "block")
        .agg(F.collect_set("poll_ts").alias("touched_at"))
    )
    compared_lines = (
        lines.join(changed_series, [*SERIES_KEY, "block"], "left")
        .withColumn(
            "poll_ts", F.explode(F.array_intersect(all_poll_times, "touched_at"))
        )
        .withColumn("in_old", F.array_contains("before", F.col("poll_ts")))
        .withColumn("in_new", F.array_contains("at", F.col("poll_ts")))
    )
    old = F.col("old_value")
    new = F.col("new_value")
    value = F.col("rec_value")
    sign = F.col("in_new").cast("int") - F.col("in_old").cast("int")
    return (
        _get_edited_cells(compared_lines, layout)
        .groupBy(*POLL_KEY, "rec_dt", "rec_territory", "block")
        .agg(
            F.try_sum(F.when(F.col("in_old"), value)).alias("old_value"),
            F.try_sum(F.when(F.col("in_new"), value)).alias("new_value"),
            F.max("in_old").alias("was_shown"),
            F.max("in_new").alias("is_shown"),
            F.sum(sign * value.cast("double")).alias("rough_rise"),
        )
        .where(~old.eqNullSafe(new) | (F.col("was_shown") != F.col("is_shown")))
        .select(
            *POLL_KEY,
            "rec_dt",
            "rec_territory",
            F.when(~F.col("was_shown"), "added")
            .when(~F.col("is_shown"), "removed")
            .when(F.coalesce(new > old, F.col("rough_rise") > 0), "raised")
            .otherwise("lowered")
            .alias("kind"),
            old,
            new,
            (F.col("rec_dt") < utc_date("poll_ts")).alias("late"),
        )
    )


def _get_edited_cells(compared_lines: DataFrame, layout: DailyLayout) -> DataFrame:
    """Unpivot compared lines, dropping cells that appear once in each poll with identical text."""
    pair_window = Window.partitionBy(*SERIES_KEY, "block", "poll_ts").orderBy("in_new")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_distinct_dates = F.array_size(F.array_distinct("dates")) == F.array_size(
        "dates"
    )
    line = F.when(has_distinct_dates, F.struct("in_old", "in_new", "dates", "counts"))
    is_pair = (
        (F.col("n_lines") == 2)
        & has_distinct_dates
        & (F.col("in_old") != F.col("other.in_old"))
        & (F.col("in_new") != F.col("other.in_new"))
    )
    paired_lines = compared_lines.withColumns(
        {
            "n_lines": F.count("*").over(unbounded_window),
            "other": F.coalesce(
                F.lag(line).over(pair_window), F.lead(line).over(pair_window)
            ),
        }
    ).withColumns(
        {
            "counts": unpack(F.col("counts")),
            "other_counts": unpack(F.col("other.counts")),
            "other_dates": F.when(is_pair, F.col("other.dates")),
        }
    )
    other_idx = F.array_position("other_dates", F.col("rec_dt")).cast("int") - 1
    is_unchanged = (other_idx >= 0) & F.get("other_counts", other_idx).eqNullSafe(
        F.col("cell")
    )
    return unpivot(paired_lines, layout).where(
        F.col("other_dates").isNull() | ~is_unchanged
    )


def build_validity_intervals(
    grid: DataFrame, layout: MetricsLayout = HOME_LAYOUT
) -> DataFrame:
    """Build SCD Type 2 intervals of consecutive polls with unchanged measures for each territory.

    ``valid_to`` is the first poll in which the measures changed or the territory was missing. If a
    poll lists a territory twice, its first line is used.
    """
    measures = [measure.name for measure in layout.measures]
    polls = materialize(sequence_polls(grid.select(*POLL_KEY).distinct(), SHEET_KEY))
    first_lines = (
        select_metric_cells(grid, layout)
        .groupBy(*POLL_KEY, "rec_territory")
        .agg(F.min_by(F.struct(*measures), "row_idx").alias("line"))
        .select(*POLL_KEY, "rec_territory", "line.*")
    )
    observations = skew_aware_join(parse_measures(first_lines, layout), polls, POLL_KEY)
    return find_consecutive_poll_runs(observations, [*SERIES_KEY, *measures]).select(
        *SERIES_KEY, "valid_from", "valid_to", "n_polls", *measures
    )


def get_end_of_day_counts(
    grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Return each territory's counts as of each day's last accepted poll.

    ``final_value`` is the count for that day in the sheet's latest accepted poll.
    """
    # The window runs over only one row per sheet and day.
    is_final = F.col("poll_day") == F.max("poll_day").over(
        Window.partitionBy("sheet_id")
    )
    end_of_day_polls = materialize(
        inspect_polls(grid, layout)
        .where(is_accepted())
        .groupBy("sheet_id", "poll_day")
        .agg(F.max_by(F.struct("poll_ts", "verdict", "dates"), "poll_ts").alias("poll"))
        .select("sheet_id", "poll.*", "poll_day", is_final.alias("is_final"))
    )
    # Assign each count to its poll day and, in the final poll, also to its record date.
    days = F.array_distinct(
        F.array("poll_day", F.when(F.col("is_final"), F.col("rec_dt")))
    )
    is_poll_day = F.col("day") == F.col("poll_day")
    is_record_date = F.col("day") == F.col("rec_dt")
    value = F.col("rec_value")
    return (
        DailyPolls.picked(grid, layout, end_of_day_polls)
        .cells()
        .withColumn("day", F.explode(days))
        .where(F.col("day").isNotNull())
        .groupBy("sheet_id", "day", "rec_territory")
        .agg(
            F.max(F.when(is_poll_day, F.col("shown_at")[0])).alias("poll_ts"),
            F.try_sum(F.when(is_poll_day, value)).alias("published_total"),
            F.try_sum(F.when(is_poll_day & is_record_date, value)).alias(
                "published_value"
            ),
            F.try_sum(F.when(F.col("is_final") & is_record_date, value)).alias(
                "final_value"
            ),
        )
        .where(F.col("poll_ts").isNotNull())
    )


def summarize_revisions(daily_history: DataFrame) -> DataFrame:
    """Return revision counts and value ranges for cells with more than one distinct value.

    Zeros represent empty cells and are ignored.
    """
    return apply_per_key(
        daily_history.where(F.col("rec_value") != 0), CELL_KEY, _aggregate_revisions
    )


def _aggregate_revisions(filled: DataFrame, scan: Callable) -> DataFrame:
    value = F.col("rec_value")
    prev_value = F.col("value_before")
    first_observations = (
        filled.groupBy(*DAILY_HISTORY_KEY)
        .agg(F.min(F.struct("ts", "id")).alias("first"))
        .select(*DAILY_HISTORY_KEY, "first.*")
    )
    observation = F.struct("ts", "id", value)
    return (
        scan(first_observations, CELL_KEY, ["ts", "id"], value_before=previous(value))
        .groupBy(*CELL_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.min(observation)["rec_value"].alias("first_value"),
            F.min("ts").alias("first_ts"),
            F.max(observation)["rec_value"].alias("newest_value"),
            F.max("ts").alias("newest_ts"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count_if(value < prev_value).alias("n_drops"),
            F.count_if(
                prev_value.isNotNull() & (utc_date("ts") > F.col("rec_dt"))
            ).alias("n_late"),
        )
        .where(F.col("n_values") > 1)
    )


def revisions_by_delay(daily_history: DataFrame) -> DataFrame:
    """Sum the cases added and removed per date and delay in days, across all sheets.

    Values with the same timestamp come from duplicate lines, not revisions, so only the first
    value at each timestamp is compared with the last value at the previous timestamp.
    """
    value = F.col("first")
    prev_value = F.col("before")

    def sum_positive_diffs(left: Column, right: Column) -> Column:
        return sum_totals(
            F.when(left > right, F.try_subtract(left, right)).otherwise(0)
        )

    delay_window = Window.partitionBy("rec_dt").orderBy("delay_days")
    return (
        apply_per_key(
            daily_history.where(F.col("rec_value").isNotNull()),
            CELL_KEY,
            _get_value_transitions,
        )
        .where(value != prev_value)
        .groupBy("rec_dt", F.datediff(utc_date("ts"), "rec_dt").alias("delay_days"))
        .agg(
            F.count("*").alias("n_revisions"),
            F.count_distinct("sheet_id").alias("n_sheets"),
            sum_positive_diffs(value, prev_value).alias("added"),
            sum_positive_diffs(prev_value, value).alias("removed"),
        )
        .withColumn(
            "net_so_far", sum_totals(F.col("added") - F.col("removed"), delay_window)
        )
    )


def _get_value_transitions(values: DataFrame, scan: Callable) -> DataFrame:
    values_by_ts = values.groupBy(*CELL_KEY, "ts").agg(
        F.min_by("rec_value", "id").alias("first"),
        F.max_by("rec_value", "id").alias("last"),
    )
    return scan(values_by_ts, CELL_KEY, ["ts"], before=previous(F.col("last")))


def build_timeline(
    daily_history: DataFrame, ledger: DataFrame, snapshot: DataFrame, territory: str
) -> DataFrame:
    """Union one territory's history, ledger and snapshot rows, numbered per sheet and date."""

    def select_events(df: DataFrame, source: str, ts: Column) -> DataFrame:
        return df.where(F.col("rec_territory") == F.lit(territory)).select(
            "sheet_id",
            "rec_dt",
            F.lit(source).alias("source"),
            ts.alias("ts"),
            "rec_value",
        )

    events = (
        select_events(daily_history, "history", F.col("ts"))
        .union(select_events(ledger, "ledger", F.col("ts")))
        .union(select_events(snapshot, "snapshot", F.col("poll_ts")))
    )
    order_by = ["ts", "source", F.asc_nulls_last("rec_value")]
    return add_row_number(events, "seq", order_by, ["sheet_id", "rec_dt"]).select(
        "sheet_id", "rec_dt", "seq", "source", "ts", "rec_value"
    )
