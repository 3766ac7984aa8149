"""Track territory renames, which otherwise split a territory's history and duplicate its alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.comparison import compare_with_previous
from tallywatch.operators.components import connected_components
from tallywatch.operators.daily import extract_territory_lines
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import GRID_ROW_KEY, POLL_KEY, SERIES_KEY
from tallywatch.settings import DAILY_LAYOUT, DailyLayout
from tallywatch.sources.scratch import materialize


def find_renames(names: DataFrame) -> DataFrame:
    """Return rows where ``old_name`` was removed from the sheet and ``new_name`` replaced it.

    ``names`` has one row per line of each poll. ``poll_ts`` is the first poll with the new name.
    """
    lines = compare_with_previous(names, names.select(*POLL_KEY).distinct())
    polls_by_name = lines.groupBy(*SERIES_KEY, "block").agg(
        *[
            F.flatten(F.collect_set(side)).alias(f"any_{side}")
            for side in ("at", "before")
        ]
    )
    removed_at = F.array_except("before", "any_at")
    added_at = F.array_except("at", "any_before")
    return (
        skew_aware_join(lines, polls_by_name, [*SERIES_KEY, "block"])
        .select(
            "*", F.posexplode(F.array(removed_at, added_at)).alias("is_new", "polls")
        )
        .withColumn("poll_ts", F.explode("polls"))
        .groupBy(*GRID_ROW_KEY)
        .agg(
            F.max(F.when(F.col("is_new") == 0, F.col("rec_territory"))).alias(
                "old_name"
            ),
            F.max(F.when(F.col("is_new") == 1, F.col("rec_territory"))).alias(
                "new_name"
            ),
        )
        .dropna()
    )


def group_renamed_territories(
    grid: DataFrame, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Map each territory name in each sheet to the ``current_name`` of its rename chain.

    The current name is the most recently seen one, with ties broken by ascending name order.
    ``n_names`` is the number of names in the chain.
    """
    names = materialize(
        extract_territory_lines(grid, layout).select(*GRID_ROW_KEY, "rec_territory")
    )

    def build_node(name_col: str) -> Column:
        return F.struct("sheet_id", F.col(name_col).alias("name"))

    components = connected_components(
        find_renames(names).select(
            build_node("old_name").alias("a"), build_node("new_name").alias("b")
        )
    )
    members = (
        names.groupBy(*SERIES_KEY)
        .agg((-F.max(F.unix_micros("poll_ts"))).alias("staleness"))
        .withColumn("node", build_node("rec_territory"))
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    summaries = members.groupBy("root").agg(
        F.min(F.struct("staleness", "rec_territory"))["rec_territory"].alias(
            "current_name"
        ),
        F.count("*").alias("n_names"),
    )
    return skew_aware_join(members, summaries, ["root"]).select(
        *SERIES_KEY, "current_name", "n_names"
    )
