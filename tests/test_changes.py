import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from tallywatch.operators.alerts import suppress_bursts, build_snapshot_alerts
from tallywatch.operators.changes import (
    get_high_water_marks,
    replay_polls,
    detect_snapshot_changes,
)
from tallywatch.operators.cooldown import replay_with_cooldown
from tallywatch.schemas import DAILY_SNAPSHOT, LEDGER, DECIMAL_TYPE
from tests.helpers import TODAY, utc_timestamp, to_multiset, make_df

CASES_SCHEMA = (
    "sheet_id bigint, rec_dt date, col_idx int, row_idx int, "
    f"rec_territory string, poll_ts timestamp, rec_value {DECIMAL_TYPE}"
)
POST_COLUMNS = ("rec_territory", "poll_ts", "rec_value")

# Each scenario: (cell value at noon, existing posts as (value, time), whether a change is expected).
NOON_POLL_SCENARIOS = {
    "new": (5, [], True),
    "fraction": (0.5, [], True),
    "zero": (0, [], False),
    "negative": (-1, [], False),
    "null": (None, [], False),
    "unchanged": (5, [(5, "11:30")], False),
    "lowered": (4, [(5, "11:30")], False),
    "recent rise": (7, [(5, "11:00:00.000001")], True),
    "rise after exactly one hour": (7, [(5, "11:00")], False),
    "below the highest post": (7, [(9, "09:00"), (5, "11:30")], False),
    "highest and latest of two posts": (10, [(9, "09:00"), (5, "11:30")], True),
    "only a post without value": (1, [(None, "09:00")], True),
    "kept open by a post without value": (7, [(5, "09:00"), (None, "11:30")], True),
    "posted after the poll": (7, [(5, "18:00")], True),
}


def make_cases_df(observations):
    return make_df(
        CASES_SCHEMA, [(1, TODAY, 2, row_idx, *rest) for row_idx, *rest in observations]
    )


def make_ledger_df(posts):
    indexed_posts = enumerate(posts)
    return make_df(
        LEDGER,
        [
            (post_id, ts, 1, TODAY, territory, value)
            for post_id, (territory, ts, value) in indexed_posts
        ],
    )


def simulate_sequential_polls(observations, is_eligible_age, initial_posts=()):
    ledger, new_posts = list(initial_posts), []
    for poll_ts, poll_rows in groupby(
        sorted(observations, key=lambda row: row[2]), key=lambda row: row[2]
    ):
        changes = []
        for _, territory, _, value in poll_rows:
            post_times = [
                ts for post_territory, ts, _ in ledger if post_territory == territory
            ]
            post_values = [
                post_value
                for post_territory, _, post_value in ledger
                if post_territory == territory and post_value is not None
            ]
            if not post_values or (
                value > max(post_values) and is_eligible_age(poll_ts - max(post_times))
            ):
                changes.append((territory, poll_ts, value))
        ledger += changes
        new_posts += changes
    return Counter(new_posts)


@pytest.fixture(scope="module")
def sightings():
    rng = random.Random(3)
    return [
        (
            row_idx,
            f"t{cell}",
            utc_timestamp("08:00") + timedelta(minutes=20 * step),
            rng.randint(1, 3 + step),
        )
        for cell in range(150)
        for step in range(14)
        for row_idx in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def test_detects_snapshot_changes():
    snapshot = [
        (1, utc_timestamp("12:00"), TODAY, name, scenario[0])
        for name, scenario in NOON_POLL_SCENARIOS.items()
    ]
    snapshot += [
        (1, utc_timestamp("12:00"), TODAY + timedelta(days=n), "other day", 5)
        for n in (-1, 1)
    ]
    posts = [
        (name, utc_timestamp(ts), value)
        for name, scenario in NOON_POLL_SCENARIOS.items()
        for value, ts in scenario[1]
    ]
    changes_df = detect_snapshot_changes(
        make_df(DAILY_SNAPSHOT, snapshot), make_ledger_df(posts)
    )
    expected = [
        (name, value)
        for name, (value, _, changed) in NOON_POLL_SCENARIOS.items()
        if changed
    ]
    assert to_multiset(changes_df, "rec_territory", "rec_value") == Counter(expected)


def test_one_hour_without_posts_suppresses_cell_for_rest_of_day():
    values_by_time = {
        "09:00": 2,
        "09:30": 3,
        "10:00": 3,
        "10:20": 4,
        "11:20": 6,
        "11:30": 9,
    }
    posts_df = replay_polls(
        make_cases_df(
            [
                (4, "Avia", utc_timestamp(ts), value)
                for ts, value in values_by_time.items()
            ]
        )
    )
    assert to_multiset(posts_df, "rec_value", "previous_value") == Counter(
        [(2, None), (3, 2), (4, 3)]
    )


@pytest.mark.parametrize("minutes", [20, 60, 1440])
def test_replay_matches_sequential_simulation(sightings, minutes):
    rng = random.Random(4)
    window = timedelta(minutes=minutes)
    initial_posts = [
        (
            f"t{rng.randrange(150)}",
            utc_timestamp(f"{rng.randint(6, 11):02}:00"),
            rng.choice([None, -1, 2, 6]),
        )
        for _ in range(150)
    ]
    posts_df = replay_polls(
        make_cases_df(sightings * 2),
        get_high_water_marks(make_ledger_df(initial_posts)),
        window,
    )
    assert to_multiset(posts_df, *POST_COLUMNS) == simulate_sequential_polls(
        sightings, lambda age: age < window, initial_posts
    )


@pytest.mark.parametrize(
    "max_folded", [1_000, 14, 0], ids=["folded", "mixed", "advanced"]
)
def test_cooldown_matches_sequential_simulation(sightings, max_folded):
    cooldown = timedelta(hours=1)
    posts_df = replay_with_cooldown(make_cases_df(sightings), cooldown, max_folded)
    assert to_multiset(posts_df, *POST_COLUMNS) == simulate_sequential_polls(
        sightings, lambda age: age >= cooldown
    )


def test_suppresses_bursts_of_more_than_ten_changes():
    snapshot = [
        (size, utc_timestamp("12:00"), TODAY, f"t{n}", 1)
        for size in (10, 11)
        for n in range(size)
    ]
    flagged_df = suppress_bursts(make_df(DAILY_SNAPSHOT, snapshot))
    assert to_multiset(flagged_df, "sheet_id", "suppressed") == {
        (10, False): 10,
        (11, True): 11,
    }


def test_totals_include_all_dates_and_are_truncated_after_summing():
    values_by_offset = {-1: 10.75, 0: 0.5, 1: -3, 2: None}
    snapshot = [
        (1, utc_timestamp("12:00"), TODAY + timedelta(days=n), "Avia", v)
        for n, v in values_by_offset.items()
    ]
    snapshot = make_df(
        DAILY_SNAPSHOT,
        snapshot + [(1, utc_timestamp("12:00"), TODAY, "Vast", 9 * 10**31)] * 2,
    )
    alerts_df = build_snapshot_alerts(
        suppress_bursts(detect_snapshot_changes(snapshot, make_ledger_df([]))), snapshot
    )
    expected = {("Avia", 0, 8): 1, ("Vast", None, None): 2}
    assert to_multiset(alerts_df, "territory", "value", "total") == expected
