"""Compare each poll of a sheet with the previous poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.clock import utc_date
from tallywatch.functions.evaluation import evaluate_once
from tallywatch.operators.daily import time_buckets_per_day
from tallywatch.operators.skew import skew_aware_join, sequence_polls
from tallywatch.schemas import SHEET_KEY
from tallywatch.sources.scratch import materialize

# Comparisons are grouped into blocks of this many consecutive polls to bound array sizes.
POLLS_PER_BLOCK = 256

SECONDS_PER_DAY = 86_400


def assign_comparison_roles(sequenced_polls: DataFrame) -> DataFrame:
    """Explode the output of :func:`sequence_polls` into one row per poll and comparison.

    A comparison is identified by its later poll, ``compared_ts``. Each poll is the earlier side
    (``is_before``) of the next poll's comparison and, except for a sheet's first poll, the later
    side of its own.
    """
    compared_ts = F.array(
        F.when(F.col("poll_no") > 0, F.col("poll_ts")), "next_poll_ts"
    )
    return (
        sequenced_polls.select(
            "*", F.posexplode(compared_ts).alias("ahead", "compared_ts")
        )
        .where(F.col("compared_ts").isNotNull())
        .withColumn("is_before", F.col("ahead") == 1)
        .withColumn("compared_no", F.col("poll_no") + F.col("ahead"))
        .drop("ahead", "poll_no", "next_poll_ts")
    )


def compare_with_previous(
    rows: DataFrame, polls: DataFrame, block_size: int = POLLS_PER_BLOCK
) -> DataFrame:
    """Return each distinct row once per ``block`` of polls, with the comparisons it appears in.

    ``at`` lists the polls that contain the row, and ``before`` those whose previous poll did. A
    poll in both arrays left the row unchanged. A sheet's first poll has no previous poll and is in
    neither. Other columns of ``polls`` are treated as part of the row, and duplicates count once.

    Rows are deduplicated within each period before the shuffle and the join to their polls. A
    period is a day, or part of a day for a frequently polled sheet.
    """
    sequenced_polls = materialize(sequence_polls(polls, SHEET_KEY))
    periods_per_day = time_buckets_per_day(
        sequenced_polls.withColumn("poll_day", utc_date("poll_ts"))
    )
    period = F.floor(
        F.unix_seconds("poll_ts") * periods_per_day / SECONDS_PER_DAY
    ).alias("period")
    deduplicated = rows.groupBy(period, *rows.drop("poll_ts").columns).agg(
        F.collect_set("poll_ts").alias("shown_at")
    )

    is_before = F.col("is_before")
    block = F.floor(F.col("compared_no") / block_size)
    roles = (
        assign_comparison_roles(sequenced_polls)
        .groupBy(period, block.alias("block"), *polls.drop("poll_ts").columns)
        .agg(
            F.collect_list(F.when(~is_before, F.col("poll_ts"))).alias("later"),
            F.collect_list(F.when(is_before, F.struct("poll_ts", "compared_ts"))).alias(
                "steps"
            ),
        )
        .withColumns(
            {"earlier": F.col("steps.poll_ts"), "next": F.col("steps.compared_ts")}
        )
    )
    at = F.array_intersect("shown_at", "later")
    before = F.transform(
        F.array_intersect("shown_at", "earlier"),
        lambda ts: F.element_at("next", F.array_position("earlier", ts).cast("int")),
    )
    content_cols = [
        c for c in dict.fromkeys([*rows.columns, *polls.columns]) if c != "poll_ts"
    ]
    return materialize(
        skew_aware_join(deduplicated, roles, [*SHEET_KEY, "period"], "inner")
        .withColumn(
            "sides", evaluate_once(F.struct(at.alias("at"), before.alias("before")))
        )
        .where(F.array_size("sides.at") + F.array_size("sides.before") > 0)
        .groupBy(*content_cols, "block")
        .agg(
            F.flatten(F.collect_list("sides.at")).alias("at"),
            F.flatten(F.collect_list("sides.before")).alias("before"),
        )
    )
