"""Test that history lookups are exact and that a catch-up run shuffles each row only a few times."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest

from tallywatch import schemas
from tallywatch.operators.daily import DailyPolls
from tallywatch.operators.sightings import get_new_occurrences
from tallywatch.schemas import DAILY_GRID, HOME_GRID, DECIMAL_TYPE, SERIES_KEY
from tallywatch.sources.store import Store
from tallywatch.streaming.monitor import start_monitor
from tallywatch.streaming.runner import CATCH_UP
from tests.helpers import (
    TODAY,
    utc_timestamp,
    to_multiset,
    make_daily_poll,
    make_df,
    make_home_line,
    make_home_poll,
    recorded_shuffles,
    write_tables,
)

N_LINES = 200


@pytest.fixture(scope="module")
def shuffles(spark, tmp_path_factory):
    """Return the shuffle metrics of a streaming catch-up run over one poll of each tab."""
    territories = [f"Ward {n}" for n in range(N_LINES)]
    date_labels = [str(TODAY - timedelta(days=offset)) for offset in range(60)]
    lines = [
        [name, "3" if n < 2 else "0", *["7"] * 59] for n, name in enumerate(territories)
    ]
    tables = {
        DAILY_GRID: make_daily_poll(utc_timestamp("09:00"), date_labels, *lines),
        HOME_GRID: make_home_poll(
            utc_timestamp("09:00"),
            *[make_home_line(name, *"123456") for name in territories],
        ),
        schemas.HOME_HISTORY: [
            (1, utc_timestamp("08:00"), 1, "Ward 0", 1, 2, 3, 4, 5, 6)
        ],
    }
    store = Store.scratch(spark)
    data_dir = write_tables(tmp_path_factory.mktemp("in"), tables)
    with recorded_shuffles() as shuffle_metrics:
        start_monitor(store, data_dir, interval=CATCH_UP).awaitTermination()
    assert to_multiset(store.read(schemas.OUTBOX), "territory") == {
        ("Ward 0",): 2,
        ("Ward 1",): 2,
    }
    assert store.read(schemas.HOME_HISTORY).count() == N_LINES
    return shuffle_metrics


def test_counts_are_shuffled_for_history_but_not_for_totals(shuffles):
    assert (
        sum(shuffle.n_rows for shuffle in shuffles if "counts" in shuffle.columns)
        == N_LINES
    )


def test_home_metric_deduplication_and_lookup_share_one_small_shuffle(shuffles):
    home_shuffles = [
        shuffle
        for shuffle in shuffles
        if any("deaths" in name for name in shuffle.columns)
    ]
    assert [shuffle.n_rows for shuffle in home_shuffles] == [N_LINES + 1]
    assert home_shuffles[0].n_bytes < 80 * N_LINES


def test_catch_up_shuffle_bytes_per_line_are_bounded(shuffles):
    assert sum(shuffle.n_bytes for shuffle in shuffles) < 1_600 * N_LINES


def test_history_lookup_matches_only_equal_non_null_values():
    ddl = f"sheet_id bigint, rec_territory string, a {DECIMAL_TYPE}, b {DECIMAL_TYPE}, ts timestamp"
    max_decimal = Decimal("9" * 32 + ".999999")
    epsilon = Decimal("0.000001")
    existing_pairs = [(1, 23), (0, epsilon), (max_decimal, -5)]
    new_pairs = [
        (12, 3),
        (10, 23),
        (23, 1),
        (0, 0),
        (0, -epsilon),
        (max_decimal, 5),
        (None, 1),
        (1, None),
    ]
    history_rows = [
        (1, "Avia", *pair, utc_timestamp("11:00"))
        for pair in [*existing_pairs, *existing_pairs, (None, 1)]
    ]
    history_rows += [
        (2, "Avia", 12, 3, utc_timestamp("08:00")),
        (1, "avia", 0, 0, utc_timestamp("08:00")),
    ]
    polled_rows = [
        (1, "Avia", *pair, utc_timestamp(time_str))
        for pair in existing_pairs + new_pairs
        for time_str in ("10:00", "09:00")
    ]
    result_df = get_new_occurrences(
        make_df(ddl, polled_rows), make_df(ddl, history_rows), [*SERIES_KEY, "a", "b"]
    )
    assert to_multiset(result_df) == Counter(
        (1, "Avia", *pair, utc_timestamp("09:00")) for pair in new_pairs
    )


def test_territory_total_sums_all_lines_and_is_null_on_overflow():
    lines = [
        ["Twice", "1", "0.000001"],
        ["Twice", "+1,000"],
        ["Bare"],
        ["Wide", "9e31", "9e31"],
        ["Wide", "1"],
        *[["Tall", "9e31", None]] * 2,
    ]
    grid_rows = make_daily_poll(utc_timestamp("09:00"), ["3/16/24", "3/17/24"], *lines)
    polls = DailyPolls.of(make_df(DAILY_GRID, grid_rows))
    expected = [
        ("Twice", Decimal("1001.000001")),
        ("Bare", 0),
        ("Wide", None),
        ("Tall", None),
    ]
    assert to_multiset(
        polls.totals(polls.facts()), "rec_territory", "total"
    ) == Counter(expected)
