"""Parse the daily tab: validate each poll's header and unpivot its lines to one count per date.

A *line* is a row below the header that has a territory name. A *fact* is one count from a line,
paired with the date in its column header.

Every poll is a full snapshot of the tab, so nearly all rows duplicate the previous poll. They are
deduplicated into *row versions* (``DailyPolls.editions``), each holding one state of a row and the
polls that contained it. This happens before the shuffle, the header join and the unpivot, so that
none of those steps is repeated for every poll.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.cells import sum_totals, read_count
from tallywatch.functions.clock import utc_date
from tallywatch.functions.evaluation import evaluate_once
from tallywatch.functions.labels import parse_free_form_dates, strict_date
from tallywatch.functions.packing import pack, unpack
from tallywatch.operators.skew import MAX_BROADCAST_ROWS, skew_aware_join
from tallywatch.schemas import (
    DAILY_HISTORY_KEY,
    GRID_ROW_KEY,
    DECIMAL_TYPE,
    POLL_KEY,
    SERIES_KEY,
)
from tallywatch.settings import DAILY_LAYOUT, DailyLayout
from tallywatch.sources.scratch import materialize

ACCEPTED = "accepted"

FACT_COLUMNS = (*GRID_ROW_KEY, "col_idx", "rec_dt", "rec_territory", "rec_value")

# A sheet's polls for one day are split into time buckets of at most roughly this size, to keep
# arrays small and spread a frequently polled sheet across tasks. A row version never spans buckets.
POLLS_PER_TIME_BUCKET = 512
TIME_BUCKET_KEY = ("poll_day", "stretch_no")

# Number of hash buckets for sheets. The most polled sheet in each sets its time buckets per day.
SHEET_HASH_BUCKETS = 1_024


def inspect_polls(
    grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT, with_landing: bool = False
) -> DataFrame:
    """Return one row per poll with its header ``dates``, validation ``verdict`` and ``poll_day``.

    ``dates`` has an entry for every date position in the poll's widest row. The verdict is
    ``no_header``, ``bad_label`` if one of those positions has no parseable date (the first is
    reported in ``bad_position`` and ``bad_label``), or ``accepted``. ``with_landing`` adds the
    poll's earliest ``landed_ts``.
    """
    landing_cols = ["landed_ts"] if with_landing else []
    is_header = F.col("row_idx") == layout.header_row
    header = F.when(is_header, pack(F.coalesce(date_cells(layout), F.array())))
    polls = (
        grid.select(
            *POLL_KEY,
            *landing_cols,
            header.alias("labels"),
            F.array_size("cells").alias("width"),
        )
        .groupBy(*POLL_KEY)
        .agg(
            F.any_value("labels", True).alias("labels"),
            F.coalesce(F.max("width"), F.lit(0)).alias("width"),
            *[F.min(column).alias(column) for column in landing_cols],
        )
        .withColumn("labels", evaluate_once(unpack(F.col("labels"))))
    )
    has_header = F.col("labels").isNotNull()
    labels = F.coalesce("labels", F.array())
    n_positions = F.least(
        F.col("width") - layout.first_date_position, F.lit(layout.max_dates)
    )
    dates = F.concat(
        _parse_date_labels(labels, layout),
        F.array_repeat(F.lit(None).cast("date"), n_positions - F.array_size(labels)),
    )
    first_null_idx = (
        F.array_position(F.transform("dates", lambda date: date.isNull()), True) - 1
    )
    invalid_idx = F.col("bad")
    return (
        polls.withColumn("dates", evaluate_once(dates))
        .withColumn(
            "bad",
            F.when(has_header & (first_null_idx >= 0), first_null_idx.cast("int")),
        )
        .select(
            *POLL_KEY,
            F.when(~has_header, "no_header")
            .when(invalid_idx.isNotNull(), "bad_label")
            .otherwise(ACCEPTED)
            .alias("verdict"),
            "dates",
            (invalid_idx + layout.first_date_position).alias("bad_position"),
            F.get("labels", invalid_idx).alias("bad_label"),
            utc_date("poll_ts").alias("poll_day"),
            *landing_cols,
        )
    )


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def date_cells(layout: DailyLayout) -> Column:
    """Return the slice of a grid row's cells that covers the date positions."""
    return F.slice("cells", layout.first_date_position + 1, layout.max_dates)


def extract_territory_lines(
    rows: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Filter to territory lines and split ``cells`` into ``rec_territory`` and raw ``counts``."""
    territory = F.get("cells", layout.territory_position)
    return (
        rows.where(_is_line(layout))
        .withColumns({"rec_territory": territory, "counts": date_cells(layout)})
        .drop("cells")
    )


def unpivot(lines: DataFrame, layout: DailyLayout = DAILY_LAYOUT) -> DataFrame:
    """Unpivot ``dates`` and ``counts`` to one row per date, with the raw ``cell`` and its value."""
    id_cols = [column for column in lines.columns if column not in ("dates", "counts")]
    cell = F.get("counts", F.col("offset"))
    return lines.select(
        *id_cols, "counts", F.posexplode("dates").alias("offset", "rec_dt")
    ).select(
        *id_cols,
        (F.col("offset") + layout.first_date_position).alias("col_idx"),
        "rec_dt",
        cell.alias("cell"),
        read_count(cell, layout.ignore).alias("rec_value"),
    )


@dataclass(frozen=True)
class DailyPolls:
    """Inspected polls and their rows: the lines of accepted polls and all rows of rejected ones.

    ``editions`` holds the row versions. Its ``shown_at`` lists the polls that contained the row and
    match on all other poll columns, which the version retains. Duplicate grid rows count once.
    """

    polls: DataFrame
    editions: DataFrame
    layout: DailyLayout

    @classmethod
    def of(
        cls,
        grid: DataFrame,
        layout: DailyLayout = DAILY_LAYOUT,
        polls: DataFrame | None = None,
    ) -> "DailyPolls":
        """Build from all polls in a grid, or from the given :func:`inspect_polls` rows."""
        if polls is None:
            polls = materialize(inspect_polls(grid, layout))
        return cls._merged(
            grid, layout, polls, F.pmod(F.hash("poll_ts"), time_buckets_per_day(polls))
        )

    @classmethod
    def picked(
        cls, grid: DataFrame, layout: DailyLayout, polls: DataFrame
    ) -> "DailyPolls":
        """Build like :meth:`of`, for at most one poll per sheet and day.

        If ``polls`` is small enough to broadcast, other polls are dropped before deduplication.
        """
        if polls.count() <= MAX_BROADCAST_ROWS:
            grid = grid.join(
                F.broadcast(polls.select(*POLL_KEY)), list(POLL_KEY), "semi"
            )
        return cls._merged(grid, layout, polls, F.lit(0))

    @classmethod
    def _merged(
        cls, grid: DataFrame, layout: DailyLayout, polls: DataFrame, bucket_id: Column
    ) -> "DailyPolls":
        bucket_key = ["sheet_id", *TIME_BUCKET_KEY]
        polls = polls.withColumn("stretch_no", bucket_id)
        poll_groups = polls.groupBy(*polls.drop("poll_ts").columns).agg(
            F.collect_list("poll_ts").alias("alike_at")
        )
        # The aggregation sorts rows by the grouping keys, so put the cells last.
        deduplicated = (
            grid.withColumns({"poll_day": utc_date("poll_ts"), "stretch_no": bucket_id})
            .withColumn("cells", pack(F.col("cells")))
            .groupBy(*bucket_key, "row_idx", "cells")
            .agg(F.collect_set("poll_ts").alias("shown_at"))
        )
        row_versions = (
            deduplicated.join(poll_groups, bucket_key, "left")
            .withColumn(
                "shown_at", evaluate_once(F.array_intersect("shown_at", "alike_at"))
            )
            .where(F.array_size("shown_at") > 0)
            .withColumn("cells", evaluate_once(unpack(F.col("cells"))))
            .where(~is_accepted() | _is_line(layout))
            .drop("alike_at")
        )
        return cls(polls, row_versions, layout)

    def condensed(
        self, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> "DailyPolls":
        """Return a copy with materialized row versions, so later steps do not rescan the grid."""
        return DailyPolls(self.polls, materialize_fn(self.editions), self.layout)

    def where(self, condition: Column) -> "DailyPolls":
        """Filter polls by a condition on any poll column except ``poll_ts``."""
        return DailyPolls(
            self.polls.where(condition), self.editions.where(condition), self.layout
        )

    def rejected_rows(self) -> DataFrame:
        """Return all grid rows of rejected polls, with the rejection ``reason``."""
        rejected = self.editions.where(~is_accepted())
        return _explode_polls(rejected).withColumnRenamed("verdict", "reason")

    def lines(self) -> DataFrame:
        """Return the row versions of accepted polls, with their ``dates`` and ``counts``."""
        return extract_territory_lines(self.editions.where(is_accepted()), self.layout)

    def cells(self) -> DataFrame:
        """Return one row per row version and date: a fact shared by all polls in ``shown_at``."""
        return unpivot(self.lines(), self.layout)

    def facts(self) -> DataFrame:
        """Return all facts from accepted polls."""
        return _explode_polls(self.cells()).select(*FACT_COLUMNS)

    def newest_facts(self, latest_polls: DataFrame) -> DataFrame:
        """Return the facts from ``latest_polls``, each of which must be its sheet's latest poll."""
        last_seen_lines = self.lines().withColumn("poll_ts", F.array_max("shown_at"))
        return unpivot(
            skew_aware_join(last_seen_lines, latest_polls, POLL_KEY, "semi"),
            self.layout,
        ).select(*FACT_COLUMNS)

    def first_seen(self) -> DataFrame:
        """Return each distinct sheet, date, territory and value, with the ``ts`` of its first poll.

        Lines are repartitioned by series before the unpivot to avoid shuffling the exploded cells.
        """
        lines = (
            self._sighted_lines()
            .select(
                *SERIES_KEY, "poll_ts", "dates", pack(F.col("counts")).alias("counts")
            )
            .repartition(*SERIES_KEY)
        )
        values = unpivot(
            lines.withColumn("counts", unpack(F.col("counts"))), self.layout
        )
        return values.groupBy(*DAILY_HISTORY_KEY).agg(F.min("poll_ts").alias("ts"))

    def cases(self) -> DataFrame:
        """Return alert candidates: facts with a positive value, dated the UTC day of their poll."""
        return _explode_polls(self._could_alert(self.lines())).select(*FACT_COLUMNS)

    def sighted_cases(self) -> DataFrame:
        """Return :meth:`cases` for only the first poll of each row version."""
        return self._could_alert(self._sighted_lines()).select(*FACT_COLUMNS)

    def totals(self, requested_keys: DataFrame) -> DataFrame:
        """Return the ``total`` over all dates for each requested accepted poll and territory.

        Each line is summed before the join to avoid shuffling its counts and dates.
        """
        series_bucket_key = (*SERIES_KEY, *TIME_BUCKET_KEY)
        requested_polls = (
            skew_aware_join(
                requested_keys.select(*POLL_KEY, "rec_territory"),
                self.polls.select(*POLL_KEY, *TIME_BUCKET_KEY),
                POLL_KEY,
            )
            .groupBy(*series_bucket_key)
            .agg(F.collect_set("poll_ts").alias("wanted_at"))
        )
        line_total = F.aggregate(
            "counts",
            F.lit(0).cast(DECIMAL_TYPE),
            lambda acc, cell: F.try_add(acc, read_count(cell, self.layout.ignore)),
        )
        lines = (
            self.lines()
            .where(F.array_size("dates") > 0)
            .select(*series_bucket_key, "shown_at", line_total.alias("line_total"))
            .join(requested_polls, list(series_bucket_key), "left")
            .withColumn("shown_at", F.array_intersect("shown_at", "wanted_at"))
        )
        return (
            _explode_polls(lines)
            .groupBy(*series_bucket_key, "poll_ts")
            .agg(sum_totals("line_total").alias("total"))
            .select(*POLL_KEY, "rec_territory", "total")
        )

    def _sighted_lines(self) -> DataFrame:
        return self.lines().withColumn("poll_ts", F.array_min("shown_at"))

    def _could_alert(self, lines: DataFrame) -> DataFrame:
        # Check the date first to avoid parsing cells for other dates.
        is_poll_day = F.col("rec_dt") == F.col("poll_day")
        return unpivot(lines, self.layout).where(is_poll_day & (F.col("rec_value") > 0))


def _explode_polls(row_versions: DataFrame) -> DataFrame:
    return row_versions.withColumn("poll_ts", F.explode("shown_at")).drop("shown_at")


def _is_line(layout: DailyLayout) -> Column:
    has_territory = F.get("cells", layout.territory_position) != ""
    return (F.col("row_idx") > layout.header_row) & has_territory


def _parse_date_labels(labels: Column, layout: DailyLayout) -> Column:
    if layout.free_form_labels:
        return parse_free_form_dates(labels, utc_date("poll_ts"))
    return F.transform(labels, strict_date)


def time_buckets_per_day(polls: DataFrame) -> Column:
    """Return a sheet's time buckets per day as an expression on ``sheet_id``, to avoid a join."""
    sheet_bucket = F.pmod(F.xxhash64("sheet_id"), F.lit(SHEET_HASH_BUCKETS))
    time_bucket_counts = dict(
        polls.groupBy("sheet_id", "poll_day")
        .count()
        .where(F.col("count") > POLLS_PER_TIME_BUCKET)
        .groupBy(sheet_bucket)
        .agg(F.ceil(F.max("count") / POLLS_PER_TIME_BUCKET))
        .collect()
    )
    if not time_bucket_counts:
        return F.lit(1)
    counts_sql = ", ".join(
        str(time_bucket_counts.get(i, 1)) for i in range(SHEET_HASH_BUCKETS)
    )
    return F.expr(f"array({counts_sql})")[sheet_bucket]
