"""Ingestion reports: failed fetches, invalid headers, unparseable cells and stale sheets."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.cells import is_blank, try_parse_number
from tallywatch.functions.clock import to_micros, micros_between, utc_date
from tallywatch.functions.evaluation import evaluate_once
from tallywatch.functions.labels import infer_header_dates, strict_date
from tallywatch.operators.daily import (
    DailyPolls,
    date_cells,
    inspect_polls,
    extract_territory_lines,
)
from tallywatch.operators.skew import (
    max_before,
    find_consecutive_poll_runs,
    scan,
    sequence_polls,
)
from tallywatch.schemas import PAYLOAD_KEY, POLL_KEY
from tallywatch.settings import DAILY_LAYOUT, REVISION_WINDOW, DailyLayout
from tallywatch.sources.payloads import parse_replies

SHEET_TAB_KEY = ("sheet_id", "tab")


def find_failed_fetches(payloads: DataFrame) -> DataFrame:
    """Return payloads that yield no grid, with the reason and the tab's previous success time."""
    outcomes = (
        parse_replies(payloads).select(*PAYLOAD_KEY, "reason", "error_code").distinct()
    )
    success_ts = F.when(F.col("reason").isNull(), F.col("poll_ts"))
    with_last_success = scan(
        outcomes, SHEET_TAB_KEY, ["poll_ts"], last_good_ts=max_before(success_ts)
    )
    return with_last_success.where(F.col("reason").isNotNull())


def find_outages(
    fetch_log: DataFrame, window: timedelta = REVISION_WINDOW
) -> DataFrame:
    """Return each run of consecutive failed fetches per tab, with the adjacent successful fetches.

    ``over_window`` is true when those successful fetches are at least one revision window apart,
    which suppresses alerts for all increases.
    """
    is_ok = F.col("outcome") == "ok"
    fetch_key = F.struct("poll_ts", "fetch_id")
    fetches = fetch_log.select("fetch_id", *PAYLOAD_KEY, "outcome").distinct()
    gap_micros = micros_between("last_ok.poll_ts", "next_ok_ts")
    # Grouping by the previous success puts an outage together with the success that ends it.
    return (
        scan(
            fetches,
            SHEET_TAB_KEY,
            ["poll_ts", "fetch_id"],
            last_ok=max_before(F.when(is_ok, fetch_key)),
        )
        .groupBy(*SHEET_TAB_KEY, "last_ok")
        .agg(
            F.min(F.when(~is_ok, fetch_key)).alias("first"),
            F.max(F.when(~is_ok, F.col("poll_ts"))).alias("end_ts"),
            F.count_if(~is_ok).alias("n_failed"),
            F.count_if(F.col("outcome") == "timeout").alias("n_timeouts"),
            F.max(F.when(is_ok, F.col("poll_ts"))).alias("next_ok_ts"),
        )
        .where(F.col("n_failed") > 0)
        .select(
            F.col("first.fetch_id").alias("first_fetch_id"),
            *SHEET_TAB_KEY,
            F.col("first.poll_ts").alias("start_ts"),
            "end_ts",
            "n_failed",
            "n_timeouts",
            F.col("last_ok.poll_ts").alias("last_ok_ts"),
            "next_ok_ts",
            F.coalesce(gap_micros >= to_micros(window), F.lit(False)).alias(
                "over_window"
            ),
        )
    )


def summarize_poll_validation(
    grid: DataFrame, polls: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Return each inspected poll's verdict, dimensions and first invalid label, if any."""
    line_counts = (
        extract_territory_lines(grid, layout)
        .groupBy(*POLL_KEY)
        .agg(F.count_distinct("row_idx").alias("n_lines"))
    )
    return polls.join(line_counts, list(POLL_KEY), "left").select(
        *POLL_KEY,
        "verdict",
        F.array_size("dates").alias("n_positions"),
        F.array_size(F.array_distinct(F.array_compact("dates"))).alias("n_dates"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        "bad_position",
        "bad_label",
    )


def infer_label_dates(grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT) -> DataFrame:
    """Infer a date for each header label that caused its poll to be rejected.

    Inference uses the whole header, so a valid label is also listed if its inferred date differs.
    ``follows_neighbour`` is true when the inferred date is one day after that of the label to its
    left, which is strong supporting evidence. A poll is ``rescued`` if all its invalid labels have
    an inferred date: the monitor accepts it when its layout allows free-form labels.
    """
    headers = (
        grid.where(F.col("row_idx") == layout.header_row)
        .select(*POLL_KEY, "cells")
        .distinct()
    )
    rejected_polls = inspect_polls(grid, layout).where(F.col("verdict") == "bad_label")
    col_idx = F.col("offset") + layout.first_date_position
    inferred_date = F.col("guess.date")
    previous_date = F.get("guesses", F.col("offset") - 1)["date"]
    return (
        headers.join(rejected_polls, list(POLL_KEY))
        .withColumn(
            "guesses",
            evaluate_once(infer_header_dates(date_cells(layout), F.col("poll_day"))),
        )
        .select("*", F.posexplode("dates").alias("offset", "strict_dt"))
        .withColumn("label", F.get("cells", col_idx))
        .withColumn("guess", F.get("guesses", "offset"))
        .where(F.coalesce(F.col("strict_dt") != inferred_date, F.lit(True)))
        .select(
            *POLL_KEY,
            col_idx.alias("col_idx"),
            "label",
            inferred_date.alias("guessed_dt"),
            "guess.style",
            (F.datediff(inferred_date, previous_date) == 1).alias("follows_neighbour"),
            F.min(inferred_date.isNotNull())
            .over(Window.partitionBy(*POLL_KEY))
            .alias("rescued"),
        )
    )


def profile_cells(polls: DailyPolls) -> DataFrame:
    """Count daily cells by sheet and ``kind``, and return the most frequent text in each group.

    ``missing``, ``blank`` and ``junk`` cells were all stored as 0.
    """
    cell, number = F.col("cell"), F.col("number")
    non_numeric_kind = F.when(is_blank(cell), "blank").otherwise("junk")
    kind = (
        F.when(cell.isNull(), "missing")
        .when(number.isNull(), non_numeric_kind)
        .when(number < 0, "negative")
        .when(cell.rlike(r"\A[0-9]++\z"), "plain")
        .when(number % 1 != 0, "fraction")
        .otherwise("formatted")
    )
    group_cols = ["sheet_id", "kind"]
    # Grouping sets count cells both by text and by the polls they appeared in, in a single pass.
    is_text_group = F.col("poll_ts").isNull()
    return (
        polls.cells()
        .withColumn("number", try_parse_number(cell, polls.layout.ignore))
        .select(
            "sheet_id",
            kind.alias("kind"),
            cell,
            "shown_at",
            F.size("shown_at").alias("n"),
        )
        .groupingSets(
            [[*group_cols, "cell"], [*group_cols, "shown_at"]],
            *group_cols,
            "cell",
            "shown_at",
        )
        .agg(F.sum("n").alias("n"))
        .withColumn("poll_ts", F.explode_outer("shown_at"))
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(is_text_group, F.col("n"))).alias("n_cells"),
            F.count_distinct("poll_ts").alias("n_polls"),
            F.min(F.when(is_text_group, F.struct(-F.col("n"), cell)))["cell"].alias(
                "top_text"
            ),
        )
    )


def find_ignored_dates(
    grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Return sheets with header dates that appear only beyond the last column the monitor reads.

    ``n_blind_polls`` counts polls whose own date is among those ignored, so no alert can fire.
    """
    end_idx = layout.first_date_position + layout.max_dates
    read_dates = F.transform(date_cells(layout), strict_date)
    unread_dates = F.transform(
        F.slice("cells", end_idx + 1, F.array_size("cells")), strict_date
    )
    ignored_dates = F.array_except(F.array_compact(unread_dates), read_dates)
    return (
        grid.where(
            (F.col("row_idx") == layout.header_row) & (F.array_size("cells") > end_idx)
        )
        .select(*POLL_KEY, F.explode(ignored_dates).alias("rec_dt"))
        .distinct()
        .groupBy("sheet_id")
        .agg(
            F.count_distinct("poll_ts").alias("n_polls"),
            F.min("poll_ts").alias("first_poll_ts"),
            F.count_distinct("rec_dt").alias("n_dates"),
            F.min("rec_dt").alias("first_dt"),
            F.count_if(F.col("rec_dt") == utc_date("poll_ts")).alias("n_blind_polls"),
        )
    )


def count_unchanged_polls(
    grids: Mapping[str, DataFrame], first_row: int = DAILY_LAYOUT.header_row
) -> DataFrame:
    """Count polls whose content is identical to the previous poll's, per sheet and tab.

    Title rows above ``first_row`` are ignored. Polls are compared by an order-independent 128-bit
    fingerprint of their rows, which avoids shuffling or collecting their content.
    """
    content = F.to_json(
        F.struct("row_idx", F.coalesce("cells", F.array()).alias("cells"))
    )
    rows = reduce(
        DataFrame.unionByName,
        [
            grid.select(
                *POLL_KEY,
                F.lit(tab).alias("tab"),
                F.when(F.col("row_idx") >= first_row, content).alias("content"),
            )
            for tab, grid in grids.items()
        ],
    )
    hash_cols = {
        name: F.when(F.col("content").isNull(), 0).otherwise(
            F.xxhash64(F.lit(name), "content")
        )
        for name in ("high", "low")
    }
    fingerprints = (
        rows.withColumns(hash_cols)
        .drop("content")
        .distinct()
        .groupBy(*PAYLOAD_KEY)
        .agg(*[F.bit_xor(name).alias(name) for name in hash_cols])
    )
    n_unchanged = F.col("n_polls") - 1
    return (
        find_consecutive_poll_runs(
            sequence_polls(fingerprints, SHEET_TAB_KEY), [*SHEET_TAB_KEY, *hash_cols]
        )
        .groupBy(*SHEET_TAB_KEY)
        .agg(
            F.sum("n_polls").alias("n_polls"),
            F.sum(n_unchanged).alias("n_unchanged"),
            F.max(n_unchanged).alias("longest_run"),
            F.max("valid_from").alias("last_change_ts"),
        )
    )
