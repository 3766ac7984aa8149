"""Report tests with hand-computed expected results, covering both sides of each rule's boundary."""

from collections import Counter
from datetime import timedelta
from math import log

import pytest

from tallywatch import schemas
from tallywatch.operators import skew
from tallywatch.operators.daily import DailyPolls
from tallywatch.reports import consensus, consistency, intake, posts, revisions, trends
from tests.helpers import (
    TODAY,
    utc_timestamp,
    to_multiset,
    make_daily_poll,
    make_df,
    make_home_line,
    make_home_poll,
    rows,
)

ALIASES = [("avia", "AV", "Avia"), ("avie", "AV", "Avia")]
HUGE_VALUE = 9 * 10**31


def days_ago(n_days):
    """Return the date ``n_days`` before ``TODAY``. ``TODAY`` is a Sunday."""
    return TODAY - timedelta(days=n_days)


def make_snapshot_df(*facts, sheet=1):
    """Build a daily snapshot polled at noon from (days ago, territory, value) tuples."""
    records = [
        (sheet, utc_timestamp("12:00"), days_ago(offset), *rest)
        for offset, *rest in facts
    ]
    return make_df(schemas.DAILY_SNAPSHOT, records)


def stored(*facts, sheet=1):
    """Build a history or ledger from (timestamp, days ago, territory, value) tuples, with IDs from 0."""
    records = [
        (n, ts, sheet, days_ago(offset), *rest)
        for n, (ts, offset, *rest) in enumerate(facts)
    ]
    return make_df(schemas.LEDGER, records)


def home_history(*records):
    return make_df(
        schemas.HOME_HISTORY,
        [(n, ts, 1, *rest) for n, (ts, *rest) in enumerate(records)],
    )


def make_filler_posts(ts, n_posts):
    return [(ts, 0, f"t{n:02}", None) for n in range(n_posts)]


def test_alerts_are_suppressed_above_ten_changes():
    ledger_df = stored(
        *make_filler_posts(utc_timestamp("09:00"), 10),
        *make_filler_posts(utc_timestamp("10:00"), 10),
        *make_filler_posts(utc_timestamp("10:00"), 1),
    )
    assert sorted(rows(posts.summarize_recorded_polls(ledger_df))) == [
        (1, utc_timestamp("09:00"), 10, False, 10, ()),
        (1, utc_timestamp("10:00"), 11, True, 0, tuple(f"t{n:02}" for n in range(10))),
    ]


def test_explain_alerts_reports_each_reason():
    ledger_df = stored(
        *[(utc_timestamp("11:00:01"), 0, name, 5) for name in "CDE"],
        (utc_timestamp("11:00"), 0, "F", 5),
    )
    snapshot_df = make_snapshot_df(
        *[(0, *pair) for pair in zip("ABCDEF", [0, 1, 5, 4, 6, 6])], (1, "G", 9)
    )
    actual = rows(
        posts.explain_alerts(snapshot_df, ledger_df).orderBy("rec_territory"),
        "reason",
        "alerted",
    )
    reasons = [
        "not_positive",
        "new",
        "unchanged",
        "lowered",
        "raised",
        "raised_too_late",
    ]
    assert actual == list(zip(reasons, [False, True, False, False, True, False]))


def test_finds_unannounced_cases():
    early_ts = utc_timestamp("09:00", days_ago(1))
    late_ts = utc_timestamp("10:00", days_ago(1))
    ledger_df = stored(
        (early_ts, 1, "A", 3),
        (early_ts, 1, "B", 3),
        (late_ts, 1, "C", 7),
        *make_filler_posts(late_ts, 10),
    )
    snapshot_df = make_snapshot_df(
        (1, "A", 3), (1, "B", 5), (1, "C", 7), (1, "D", 2), (2, "D", 9), (0, "D", 9)
    )
    assert sorted(
        rows(
            posts.find_unannounced_cases(snapshot_df, ledger_df),
            "rec_territory",
            "missed",
            "cause",
        )
    ) == [
        ("B", 2, "rose_later"),
        ("C", 7, "withheld"),
        ("D", 2, "never_posted"),
    ]


def test_finds_each_type_of_invalid_post():
    updates = [
        ("09:00", 2),
        ("09:00", 2),
        ("09:30", 2),
        ("10:29:59", 3),
        ("11:29:59", 4),
    ]
    ledger_df = stored(
        *[(utc_timestamp(time_str), 0, "A", value) for time_str, value in updates],
        (utc_timestamp("09:00"), 1, "B", 0),
        (utc_timestamp("09:00"), 1, "C", 1),
    )
    expected = {
        1: "repeat",
        2: "not_higher",
        4: "too_late",
        5: "not_positive",
        6: "wrong_day",
    }
    assert (
        dict(rows(posts.find_invalid_posts(ledger_df), "post_id", "fault")) == expected
    )


def test_finds_retractions_for_lowered_or_removed_values():
    updates = [
        ("09:00", "A", 4),
        ("09:10", "A", 5),
        ("09:20", "A", 9),
        ("09:00", "B", 2),
    ]
    ledger_df = stored(
        *[
            (utc_timestamp(time_str), 0, *rest)
            for time_str, *rest in [*updates, ("09:00", "C", 2)]
        ]
    )
    ledger_df = ledger_df.union(stored((utc_timestamp("09:00"), 0, "A", 1), sheet=2))
    result_df = posts.find_retractions(
        ledger_df, make_snapshot_df((0, "A", 1), (0, "A", 4), (0, "C", 2))
    )
    assert sorted(rows(result_df)) == [
        (1, TODAY, "A", "lowered", 9, 4, 5, utc_timestamp("09:10")),
        (1, TODAY, "B", "removed", 2, None, 2, utc_timestamp("09:00")),
    ]


def test_reports_each_delivery_status():
    ledger_df = stored(
        *make_filler_posts(utc_timestamp("09:00"), 2),
        *make_filler_posts(utc_timestamp("10:00"), 11),
    )
    attempts = [
        (1, 0, "chat", utc_timestamp("09:01"), "failed"),
        *[(2, 0, "chat", utc_timestamp("09:02"), "sent")] * 2,
    ]
    attempts += [
        (3, 0, "social", utc_timestamp("09:01"), "failed"),
        (4, 1, "Chat", utc_timestamp("09:01"), "sent"),
    ]
    send_log_df = make_df(schemas.SEND_LOG, [(*attempt, None) for attempt in attempts])
    sheets_df = make_df(
        schemas.SHEETS, [(1, None, "true", "True", None, None, None, None)]
    )
    result_df = (
        posts.get_delivery_statuses(ledger_df, send_log_df, sheets_df)
        .where("post_id <= 2")
        .drop("sheet_id")
    )
    assert sorted(rows(result_df)) == [
        (0, "chat", "sent", 2, utc_timestamp("09:02")),
        (0, "social", "failed", 1, None),
        (1, "chat", "lost", 0, None),
        (1, "social", "off", 0, None),
        (2, "chat", "withheld", 0, None),
        (2, "social", "withheld", 0, None),
    ]


def test_joins_home_metrics_as_of_post_time():
    ledger_df = stored(
        *[
            (utc_timestamp(time_str), 0, "A", 1)
            for time_str in ("08:59", "09:00", "13:59")
        ]
    )
    updates = [("09:00", 7), ("09:00", 5), ("14:00", 9)]
    history_df = home_history(
        *[
            (utc_timestamp(time_str), "A", cases, 0, 0, 0, 0, 0)
            for time_str, cases in updates
        ]
    )
    actual = rows(
        posts.join_home_metrics_as_of(ledger_df, history_df), "post_id", "cases"
    )
    assert dict(actual) == {0: None, 1: 5, 2: 5}


def test_backtest_evaluates_each_window_and_limit():
    grid_rows = make_daily_poll(
        utc_timestamp("09:00"), ["3/17/24"], ["A", "1"], ["B", "1"]
    )
    grid_rows += make_daily_poll(
        utc_timestamp("09:30"), ["3/17/24"], ["A", "2"], ["B", "1"]
    )
    cases_df = DailyPolls.of(make_df(schemas.DAILY_GRID, grid_rows)).sighted_cases()
    assert sorted(rows(posts.backtest(cases_df, [30, 31], [1, 2]))) == [
        (30, 1, 2, 1, 0),
        (30, 2, 2, 0, 2),
        (31, 1, 3, 1, 1),
        (31, 2, 3, 0, 3),
    ]


def test_finds_duplicate_keys_and_null_values():
    history_df = stored(
        *[(utc_timestamp("09:00"), 0, "A", value) for value in (1, 1, 2, None, None)]
    )
    home_df = make_df(
        schemas.HOME_SNAPSHOT,
        [(1, utc_timestamp("09:00"), name, *[0] * 6) for name in "AAa"],
    )
    daily_df = make_snapshot_df((0, "A", 1), (0, "A", None), (1, "A", 1))
    result_df = consistency.find_constraint_violations(
        daily_df, history_df, stored(), home_df
    )
    assert sorted(rows(result_df, "table_name", "rule", "n_rows")) == [
        ("latest_daily_data", "null_value", 1),
        ("latest_daily_data", "repeated_key", 2),
        ("latest_home_data", "repeated_key", 2),
        ("raw_daily_data", "null_value", 2),
        ("raw_daily_data", "repeated_tuple", 2),
    ]


def test_finds_inconsistent_home_metrics():
    metrics = [
        (10, 2, 3, 5, 10, 5),
        (10, 4, 6, 9, 0, 0),
        (10, 5, 7, 4, 9, 1),
        (10, 0, 0, -3, 0, 0),
    ]
    result_df = consistency.find_inconsistent_metrics(
        home_history(*[(utc_timestamp("09:00"), "A", *row) for row in metrics])
    )
    assert sorted(rows(result_df, "id", "rule", "gap")) == [
        (2, "active_mismatch", 3),
        (2, "cases_over_tested", 1),
        (2, "closed_over_cases", 2),
        (2, "severe_over_active", 3),
        (3, "negative", 3),
    ]


def test_compares_daily_and_home_totals():
    daily_df = make_snapshot_df(
        (0, "A", 2), (-1, "A", 3), (0, "B", 4), (0, "C", 6), (0, "D", None)
    )
    home_df = make_df(
        schemas.HOME_SNAPSHOT,
        [(1, utc_timestamp("09:00"), name, *[5] * 6) for name in "ABCE"],
    )
    assert sorted(
        rows(consistency.compare_tabs(daily_df, home_df).drop("sheet_id"))
    ) == [
        ("A", 5, 5, 0, "equal"),
        ("B", 4, 5, 1, "home_higher"),
        ("C", 6, 5, -1, "daily_higher"),
        ("D", 0, None, None, "daily_only"),
        ("E", None, 5, None, "home_only"),
    ]


def test_outliers_require_min_series_length_and_deviation_over_ten_times_spread():
    series = {"A": [5, 5, 5, 5, 5, 15, 16], "B": [5, 5, 5, 5, 5, 0, 99]}
    history_df = stored(
        *[(utc_timestamp("09:00"), 0, name, n) for name in series for n in series[name]]
    )
    assert rows(consistency.find_outliers(history_df)) == [(6, 1, TODAY, "A", 16, 5, 1)]


def test_rolling_week_windows_use_calendar_days():
    snapshot_df = make_snapshot_df(
        *[
            (offset, "A", n)
            for offset, n in zip([14, 13, 7, 6, 0, 0], [1, 2, 4, 8, 1, 3])
        ]
    )
    actual = rows(
        trends.compute_running_totals(snapshot_df)
        .orderBy("rec_dt")
        .drop(*schemas.CELL_KEY)
    )
    assert (actual[0], actual[-1]) == ((1, 1, 1, 0, None), (4, 19, 12, 6, 2.0))


def test_sum_overflow_returns_null_not_zero():
    snapshot_df = make_snapshot_df(
        (9, "A", 1), (8, "A", HUGE_VALUE), (8, "A", HUGE_VALUE), (0, "A", 2)
    )
    result_df = trends.compute_running_totals(snapshot_df).orderBy("rec_dt")
    expected = [(1, 1, 1), (None, None, None), (2, None, 2)]
    assert rows(result_df, "new_cases", "running_total", "week_cases") == expected


def test_weekly_subtotals():
    snapshot_df = make_snapshot_df((7, "A", 1), (6, "A", 2), (0, "A", 4), (0, "B", -1))
    assert to_multiset(
        trends.compute_weekly_totals(snapshot_df).drop("sheet_id")
    ) == Counter(
        [
            ("territory", days_ago(13), "A", 1, 1, 1),
            ("territory", days_ago(6), "A", 6, 2, 1),
            ("territory", days_ago(6), "B", -1, 1, 0),
            ("week", days_ago(13), None, 1, 1, 1),
            ("week", days_ago(6), None, 5, 2, 1),
            ("sheet", None, None, 6, 3, 1),
        ]
    )


def test_top_territories_break_ties_by_name_and_include_unranked_in_share_denominator():
    snapshot_df = make_snapshot_df(
        (0, "b", 1), (0, "b", 1), (0, "C", 2), (0, "A", 4), (0, "D", -5)
    )
    result_df = trends.get_daily_top_territories(snapshot_df, places=2).drop(
        "sheet_id", "rec_dt"
    )
    assert sorted(rows(result_df)) == [(1, "A", 4, 0.5), (2, "C", 2, 0.25)]


def test_growth_fit_requires_five_points_in_last_two_weeks():
    doubling_facts = [(offset, "A", 2 ** (14 - offset)) for offset in (1, 2, 3, 5, 14)]
    excluded_facts = [
        (0, "A", 1),
        (15, "A", 99),
        (4, "A", 0),
        *[(offset, "B", 1) for offset in range(5)],
    ]
    [actual] = rows(
        trends.fit_exponential_growth(
            make_snapshot_df(*doubling_facts, *excluded_facts)
        )
    )
    assert actual == (1, "A", 5, pytest.approx(2), pytest.approx(2**14))


def test_computes_daily_deltas_from_running_totals():
    history_df = home_history(
        (utc_timestamp("23:59", days_ago(3)), "A", 0, 0, 0, 0, 5, 0),
        (utc_timestamp("00:00"), "A", 99, 9, 9, 0, 99, 0),
        (utc_timestamp("00:00"), "A", 8, 2, 1, 0, 4, 0),
    )
    assert sorted(
        rows(trends.compute_daily_deltas(history_df).drop(*schemas.SERIES_KEY))
    ) == [
        (days_ago(3), 0, 0, None, None, None, None, None, None),
        (TODAY, 8, 2, 8, 2, 1, -1, 3, 0.25),
    ]


def test_consensus_is_lower_median_of_one_count_per_sheet():
    snapshot_df = make_snapshot_df(
        (1, "Avia", 1), (1, "AVIE*", 3), (0, "Avia", 9), (1, "Elsewhere", 9)
    )
    for sheet, value in enumerate([3, 7, 8], start=2):
        snapshot_df = snapshot_df.union(
            make_snapshot_df((1, "Avia", value), sheet=sheet)
        )
    counts_df = consensus.get_country_counts(
        snapshot_df, make_df(schemas.COUNTRY_ALIASES, ALIASES)
    )
    assert rows(consensus.compute_median_counts(counts_df)) == [
        ("AV", days_ago(1), 4, 3, 3, 8, 2)
    ]


def test_two_conflicting_sheets_get_equal_trust_weights():
    snapshot_df = make_snapshot_df((1, "Avia", -5), (2, "Avia", 9)).union(
        make_snapshot_df((1, "Avia", 3), sheet=2)
    )
    counts_df = consensus.get_country_counts(
        snapshot_df, make_df(schemas.COUNTRY_ALIASES, ALIASES)
    )
    expected_weight = pytest.approx(1 / (0.01 + log(2) ** 2))
    actual = rows(consensus.compute_trust_weights(counts_df, iterations=2))
    assert sorted(actual) == [(1, 1, expected_weight), (2, 1, expected_weight)]


def test_outage_of_exactly_one_hour_exceeds_window():
    fetch_times = ["08:00", "09:00", "09:10", "09:20", "10:00", "10:30", "10:59:59"]
    outcomes = ["timeout", "ok", "timeout", "http_error", "ok", "OK", "ok"]
    fetches = [
        (n, 1, "daily", utc_timestamp(fetch_times[n]), outcomes[n], None, None)
        for n in range(7)
    ]
    result_df = intake.find_outages(make_df(schemas.FETCH_LOG, fetches * 2)).drop(
        "sheet_id", "tab"
    )
    assert sorted(rows(result_df)) == [
        (
            0,
            utc_timestamp("08:00"),
            utc_timestamp("08:00"),
            1,
            1,
            None,
            utc_timestamp("09:00"),
            False,
        ),
        (
            2,
            utc_timestamp("09:10"),
            utc_timestamp("09:20"),
            2,
            1,
            utc_timestamp("09:00"),
            utc_timestamp("10:00"),
            True,
        ),
        (
            5,
            utc_timestamp("10:30"),
            utc_timestamp("10:30"),
            1,
            0,
            utc_timestamp("10:00"),
            utc_timestamp("10:59:59"),
            False,
        ),
    ]


def test_profiles_each_cell_category():
    lines = [
        ["A", cell] for cell in (None, " ", "n/a", "-1.5", "1.5", "8", "7", "+1,234")
    ]
    grid_rows = make_daily_poll(utc_timestamp("09:00"), ["3/17/24"], *lines, ["A"]) * 2
    grid_rows += make_daily_poll(utc_timestamp("10:00"), ["3/17/24"], ["A", "9"])
    result_df = intake.profile_cells(
        DailyPolls.of(make_df(schemas.DAILY_GRID, grid_rows))
    ).drop("sheet_id")
    assert sorted(rows(result_df)) == [
        ("blank", 1, 1, " "),
        ("formatted", 1, 1, "+1,234"),
        ("fraction", 1, 1, "1.5"),
        ("junk", 1, 1, "n/a"),
        ("missing", 2, 1, None),
        ("negative", 1, 1, "-1.5"),
        ("plain", 3, 2, "7"),
    ]


def test_counts_unchanged_home_polls_and_builds_validity_intervals():
    values = ["5", "5", "5", "5.0", "7", None, "7", "7"]
    timestamps = [utc_timestamp(f"0{hour}:00") for hour in range(8)]
    polls = [
        make_home_poll(ts, *[make_home_line("A", n)] * bool(n))
        for ts, n in zip(timestamps, values)
    ]
    grid_df = make_df(schemas.HOME_GRID, [row for poll in polls for row in poll])
    assert rows(intake.count_unchanged_polls({"home": grid_df})) == [
        (1, "home", 8, 3, 2, timestamps[6])
    ]
    intervals_df = revisions.build_validity_intervals(grid_df)
    assert sorted(rows(intervals_df, "valid_from", "valid_to", "n_polls", "cases")) == [
        (timestamps[0], timestamps[4], 4, 5),
        (timestamps[4], timestamps[5], 1, 7),
        (timestamps[6], None, 2, 7),
    ]


def test_end_of_day_counts_use_last_accepted_poll():
    grid_rows = [
        *make_daily_poll(utc_timestamp("09:00", days_ago(1)), ["3/16/24"], ["A", "9"]),
        *make_daily_poll(
            utc_timestamp("23:00", days_ago(1)),
            ["3/15/24", "3/16/24"],
            ["A", "1", "2"],
            ["B", "0", "5"],
        ),
        *make_daily_poll(utc_timestamp("23:59", days_ago(1)), ["soon"], ["A", "9"]),
        *make_daily_poll(utc_timestamp("00:00"), ["3/16/24"], ["A", "3"], ["A", "1"]),
    ]
    assert sorted(
        rows(revisions.get_end_of_day_counts(make_df(schemas.DAILY_GRID, grid_rows)))
    ) == [
        (1, days_ago(1), "A", utc_timestamp("23:00", days_ago(1)), 3, 2, 4),
        (1, days_ago(1), "B", utc_timestamp("23:00", days_ago(1)), 5, 5, None),
        (1, TODAY, "A", utc_timestamp("00:00"), 4, None, None),
    ]


@pytest.mark.parametrize(
    "hot_excess", [skew.HOT_EXCESS, 3], ids=["ordinary", "one cell hot"]
)
def test_summarizes_revisions_by_cell_and_by_delay(hot_excess, monkeypatch):
    monkeypatch.setattr(skew, "HOT_EXCESS", hot_excess)
    timestamps = [
        utc_timestamp(time_str, days_ago(1)) for time_str in ("08:00", "09:00", "23:59")
    ]
    timestamps += [utc_timestamp("00:00"), utc_timestamp("05:00")]
    history_df = stored(
        *[(ts, 1, "A", value) for ts, value in zip(timestamps, [0, 5, 9, 7, 5])],
        *[(timestamps[0], 1, "B", value) for value in (4, 0)],
    )
    assert rows(revisions.summarize_revisions(history_df)) == [
        (1, days_ago(1), "A", 3, 5, timestamps[1], 7, timestamps[3], 5, 9, 1, 1)
    ]
    assert sorted(rows(revisions.revisions_by_delay(history_df))) == [
        (days_ago(1), 0, 2, 1, 9, 0, 9),
        (days_ago(1), 1, 2, 1, 0, 4, 5),
    ]


def test_timeline_is_ordered_by_time_source_and_value():
    territory, noon = "O'Avia", utc_timestamp("12:00")
    history_df = stored(
        (noon, 0, territory, None),
        (noon, 0, territory, 2),
        (noon, 0, f"{territory} ", 1),
    )
    ledger_df = stored(
        (utc_timestamp("09:00"), 0, territory, 9), (noon, 0, territory, 1)
    )
    result_df = revisions.build_timeline(
        history_df, ledger_df, make_snapshot_df((0, territory, 0)), territory
    )
    assert sorted(rows(result_df, "seq", "source", "rec_value")) == [
        (1, "ledger", 9),
        (2, "history", 2),
        (3, "history", None),
        (4, "ledger", 1),
        (5, "snapshot", 0),
    ]
