"""Apply the alert window as a cooldown: defer an increase until the last post is old enough.

Each post determines when the next is allowed, so a cell's polls must be processed in order.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.clock import to_micros, micros_between
from tallywatch.operators.changes import filter_above_previous, get_poll_peaks
from tallywatch.operators.skew import skew_aware_join
from tallywatch.schemas import CELL_KEY, DAILY_HISTORY_KEY, DECIMAL_TYPE
from tallywatch.settings import REVISION_WINDOW
from tallywatch.sources.scratch import materialize

# Maximum number of polls per cell to collect into an array.
MAX_FOLDED_POLLS = 10_000

_POSTS_SCHEMA = f"array<struct<poll_ts: timestamp, peak: {DECIMAL_TYPE}, previous_value: {DECIMAL_TYPE}>>"


def replay_with_cooldown(
    cases: DataFrame,
    cooldown: timedelta = REVISION_WINDOW,
    max_folded_polls: int = MAX_FOLDED_POLLS,
) -> DataFrame:
    """Return the facts in ``cases`` that would be posted, starting from an empty ledger.

    A fact is posted if it is its cell's first, or if it exceeds the highest posted value and the
    latest post is at least ``cooldown`` old. A deferred increase is posted at the first poll after
    the cooldown, if it is still present. Facts from the same poll are evaluated independently.

    Cells with up to ``max_folded_polls`` polls are folded in a single pass. Cells with more (hot
    keys) are processed together, one post per cell per iteration, which takes at most one
    iteration for each cooldown interval in a day.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the cooldown must be longer than zero")
    facts = materialize(cases.select(*DAILY_HISTORY_KEY, "poll_ts"))
    peaks = get_poll_peaks(facts)
    hot_keys = (
        facts.groupBy(*CELL_KEY)
        .count()
        .where(F.col("count") > max_folded_polls)
        .select(*CELL_KEY)
    )
    if hot_keys.isEmpty():
        posts = _select_posts_by_fold(peaks, cooldown)
    else:
        posts = _select_posts_by_fold(
            skew_aware_join(peaks, hot_keys, CELL_KEY, "anti"), cooldown
        ).unionByName(
            _select_posts_iteratively(
                skew_aware_join(peaks, hot_keys, CELL_KEY, "semi"), cooldown
            )
        )
    return filter_above_previous(facts, posts).select(*facts.columns)


def _may_post(poll: Column, last_post: Column, cooldown: timedelta) -> Column:
    cooldown_elapsed = micros_between(
        last_post["poll_ts"], poll["poll_ts"]
    ) >= to_micros(cooldown)
    return cooldown_elapsed & (poll["peak"] > last_post["peak"])


def _select_posts_by_fold(peaks: DataFrame, cooldown: timedelta) -> DataFrame:
    def append_if_eligible(posts: Column, poll: Column) -> Column:
        last_post = F.try_element_at(posts, F.lit(-1))
        entry = poll.withField("previous_value", last_post["peak"])
        is_eligible = last_post.isNull() | _may_post(poll, last_post, cooldown)
        return F.when(is_eligible, F.array_append(posts, entry)).otherwise(posts)

    sorted_polls = F.sort_array(F.collect_list(F.struct("poll_ts", "peak")))
    return (
        peaks.groupBy(*CELL_KEY)
        .agg(sorted_polls.alias("polls"))
        .select(
            *CELL_KEY,
            F.inline(
                F.aggregate("polls", F.array().cast(_POSTS_SCHEMA), append_if_eligible)
            ),
        )
    )


def _select_posts_iteratively(peaks: DataFrame, cooldown: timedelta) -> DataFrame:
    polls = materialize(
        peaks.select(*CELL_KEY, F.struct("poll_ts", "peak").alias("poll"))
    )

    def select_earliest(candidates: DataFrame, previous_value: Column) -> DataFrame:
        entry = F.col("poll").withField("previous_value", previous_value)
        return materialize(
            candidates.groupBy(*CELL_KEY).agg(F.min(entry).alias("post"))
        )

    post_batches = [select_earliest(polls, F.lit(None).cast(DECIMAL_TYPE))]
    while not post_batches[-1].isEmpty():
        with_last_post = skew_aware_join(polls, post_batches[-1], CELL_KEY, "inner")
        eligible_polls = with_last_post.where(
            _may_post(F.col("poll"), F.col("post"), cooldown)
        )
        post_batches.append(select_earliest(eligible_polls, F.col("post.peak")))
    return reduce(DataFrame.unionByName, post_batches).select(*CELL_KEY, "post.*")
