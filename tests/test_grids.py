from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.packing import SEPARATOR, pack, unpack
from tallywatch.operators.comparison import compare_with_previous
from tallywatch.operators.daily import POLLS_PER_TIME_BUCKET, DailyPolls, inspect_polls
from tallywatch.operators.metrics import parse_metrics_rows
from tallywatch.queries import cleaning
from tallywatch.reports.intake import find_ignored_dates, infer_label_dates
from tallywatch.reports.revisions import build_change_feed
from tallywatch.schemas import DAILY_GRID, HOME_GRID, MEASURES
from tallywatch.session import overridden
from tallywatch.settings import HOME_LAYOUT, DailyLayout
from tallywatch.sources.scratch import materialize
from tests.helpers import (
    TODAY,
    utc_timestamp,
    to_multiset,
    make_daily_poll,
    make_df,
    make_home_line,
    make_home_poll,
    recorded_shuffles,
    rows,
)

LABELS = ["3/15/2024", "2024-03-16", "3/17/24"]
DAYS = [TODAY - timedelta(days=days_ago) for days_ago in (2, 1, 0)]


def facts(grid_rows, layout=DailyLayout()):
    polls = DailyPolls.of(make_df(DAILY_GRID, grid_rows), layout)
    return to_multiset(polls.facts(), "rec_territory", "rec_dt", "rec_value")


def test_unpivot_deduplicates_grid_rows_and_fills_missing_counts_with_zero():
    data_rows = [
        ["Avia", "+1,200", "", "+34"],
        ["Avia", "+1,200", "", "+34"],
        [" ", " ", "n/a", "1"],
        ["0", "-2"],
        ["", "9", "9", "9"],
        [None, "9"],
        [],
    ]
    counts = [
        ("Avia", 1200, 0, 34),
        ("Avia", 1200, 0, 34),
        (" ", 0, 0, 1),
        ("0", -2, 0, 0),
    ]
    expected = [
        (name, day, n) for name, *values in counts for day, n in zip(DAYS, values)
    ]
    assert facts(
        make_daily_poll(utc_timestamp("12:00"), LABELS, *data_rows) * 2
    ) == Counter(expected)


def test_inspect_polls_reports_validation_status():
    wide_title_rows = [
        (4, utc_timestamp("12:00"), 0, ["a"] * 6, utc_timestamp("12:00"))
    ]
    grid_rows = [
        *make_daily_poll(utc_timestamp("12:00"), LABELS, ["Avia"], sheet=1),
        *make_daily_poll(utc_timestamp("12:00"), ["3/15/2024", "soon", ""], sheet=2),
        *make_daily_poll(
            utc_timestamp("12:00"), LABELS, ["Avia", "1", "2", "3", "4"], sheet=3
        ),
        *wide_title_rows + make_daily_poll(utc_timestamp("12:00"), LABELS, sheet=4)[1:],
        *make_daily_poll(utc_timestamp("12:00"), LABELS, sheet=5)[:3],
        (6, utc_timestamp("12:00"), 3, None, utc_timestamp("12:00")),
    ]
    polls_df = inspect_polls(make_df(DAILY_GRID, grid_rows)).orderBy("sheet_id")
    assert rows(polls_df, "verdict", "bad_position", "bad_label") == [
        ("accepted", None, None),
        ("bad_label", 3, "soon"),
        ("bad_label", 5, None),
        ("bad_label", 5, None),
        ("no_header", None, None),
        ("accepted", None, None),
    ]


def test_dates_beyond_the_limit_are_ignored_and_reported():
    labels = [
        str(TODAY - timedelta(days=days_ago)) for days_ago in range(65, -1, -1)
    ] + ["junk"]
    poll = make_daily_poll(utc_timestamp("12:00"), labels, ["Avia", *["1"] * 67])
    assert max(day for _, day, _ in facts(poll)) == TODAY - timedelta(days=1)
    assert max(day for _, day, _ in facts(poll, DailyLayout(max_dates=66))) == TODAY
    assert rows(find_ignored_dates(make_df(DAILY_GRID, poll * 2))) == [
        (1, 1, utc_timestamp("12:00"), 1, TODAY, 1)
    ]


def test_parses_custom_daily_layout():
    cells = [["Name", "Note", "3/17/2024"], ["Avia", "9", "1'200"]]
    grid_rows = [
        (1, utc_timestamp("12:00"), n, row, utc_timestamp("12:00"))
        for n, row in enumerate(cells)
    ]
    layout = DailyLayout(header_row=0, territory_position=0, ignore="'")
    assert facts(grid_rows, layout) == Counter([("Avia", TODAY, 1200)])


def test_free_form_mode_accepts_poll_only_if_all_labels_parse():
    grid_rows = [
        *make_daily_poll(
            utc_timestamp("12:00"),
            ["3/15/2024", "16/3/2024", "Mar 17"],
            ["Avia", "1", "2", "3"],
        ),
        *make_daily_poll(
            utc_timestamp("13:00"), ["Mar 16", "next"], ["Avia", "4", "5"]
        ),
    ]
    assert not facts(grid_rows)
    rescued_facts = facts(grid_rows, DailyLayout(free_form_labels=True))
    assert rescued_facts == Counter(zip(["Avia"] * 3, DAYS, [1, 2, 3]))
    inferred_df = infer_label_dates(make_df(DAILY_GRID, grid_rows * 2)).orderBy(
        "poll_ts", "col_idx"
    )
    assert rows(inferred_df.drop("sheet_id", "poll_ts")) == [
        (3, "16/3/2024", DAYS[1], "day_first", True, True),
        (4, "Mar 17", DAYS[2], "month_name", True, True),
        (2, "Mar 16", DAYS[1], "month_name", None, False),
        (3, "next", None, None, None, False),
    ]


@pytest.mark.parametrize(
    "header",
    [
        "28.2.2024|29.2.2024|1.3.2024|2.3.2024",
        "28/2/2024|29/2/2024|1/3/2024|2/3/2024",
        "2-28-2024|2-29-2024|3-1-2024|3-2-2024",
        "28. 2.|Thu 2/29|1. 3.|3/2/2024",
        "1.3.24|2.3.24",
        "3-1-24|3-2-24",
        "2.3.2024",
    ],
)
def test_dates_are_inferred_from_entire_header(header):
    labels = header.split("|")
    last_date = date(2024, 3, 2)
    grid_df = make_df(
        DAILY_GRID, make_daily_poll(utc_timestamp("12:00", last_date), labels)
    )
    dates = tuple(
        last_date - timedelta(days=days_ago)
        for days_ago in reversed(range(len(labels)))
    )
    assert rows(
        inspect_polls(grid_df, DailyLayout(free_form_labels=True)), "dates"
    ) == [(dates,)]
    inferred_rows = rows(
        infer_label_dates(grid_df), "col_idx", "guessed_dt", "follows_neighbour"
    )
    assert len(inferred_rows) == len(labels) - header.count("3/2/2024")
    assert all(
        row == (row[0], dates[row[0] - 2], row[0] > 2 or None) for row in inferred_rows
    )


def test_valid_header_skips_date_inference():
    poll = make_daily_poll(
        utc_timestamp("12:00"), ["11/3/2024", "12/3/2024"], ["Avia", "1", "2"]
    )
    assert facts(poll, DailyLayout(free_form_labels=True)) == facts(poll)


def test_repeated_rows_are_aggregated_map_side_even_without_broadcast(spark):
    timestamps = [utc_timestamp("09:00") + timedelta(minutes=n) for n in range(300)]
    grid_df = make_df(
        DAILY_GRID,
        [
            row
            for ts in timestamps
            for row in make_daily_poll(ts, LABELS, ["Avia", "1"])
        ],
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        row_versions_df = DailyPolls.of(grid_df.coalesce(2)).editions
        assert [len(version.shown_at) for version in row_versions_df.collect()] == [300]
    nodes = [row_versions_df._jdf.queryExecution().executedPlan()]
    shuffle_row_counts = []
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and "cells" in list(
            node.schema().fieldNames()
        ):
            shuffle_row_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    assert shuffle_row_counts == [5, 2 * 5]


def test_first_seen_and_totals_shuffle_few_bytes_per_count():
    labels = [str(TODAY - timedelta(days=days_ago)) for days_ago in range(60)]
    grid_rows = make_daily_poll(
        utc_timestamp("09:00"),
        labels,
        *[[f"Ward {n}", *["7"] * 60] for n in range(200)],
    )
    with recorded_shuffles() as shuffles:
        polls = DailyPolls.of(make_df(DAILY_GRID, grid_rows)).condensed()
        assert to_multiset(materialize(polls.first_seen()), "rec_value") == {
            (7,): 200 * 60
        }
        assert to_multiset(materialize(polls.totals(polls.cases())), "total") == {
            (420,): 200
        }
    assert max(shuffle.n_bytes for shuffle in shuffles) < 12 * 200 * 60


def test_free_form_mode_adds_only_rescued_polls(spark, messy_dir):
    strict = to_multiset(cleaning.normalize_daily(spark, messy_dir))
    lenient = to_multiset(cleaning.normalize_daily_free_form(spark, messy_dir))
    rescued_df = cleaning.guess_date_labels(spark, messy_dir).where("rescued")
    assert strict < lenient
    assert {fact[:2] for fact in lenient - strict} <= set(
        rows(rescued_df, "sheet_id", "poll_ts")
    )


def test_high_frequency_polls_are_bucketed_without_data_loss():
    counts = {
        utc_timestamp("09:00") + timedelta(seconds=n): n // 1_024 for n in range(2_100)
    }
    grid_rows = [
        row
        for ts, n in counts.items()
        for row in make_daily_poll(ts, LABELS[2:], ["Avia", str(n)])
    ]
    polls = DailyPolls.of(make_df(DAILY_GRID, grid_rows))
    assert (
        polls.editions.agg(F.max(F.size("shown_at"))).first()[0]
        <= POLLS_PER_TIME_BUCKET
    )
    assert polls.editions.select("stretch_no").distinct().count() == 5
    assert to_multiset(polls.facts(), "poll_ts", "rec_value") == Counter(counts.items())
    assert to_multiset(polls.totals(polls.facts()), "poll_ts", "total") == Counter(
        counts.items()
    )
    change_feed_df = build_change_feed(make_df(DAILY_GRID, grid_rows)).orderBy(
        "poll_ts"
    )
    assert rows(change_feed_df, "poll_ts", "new_value") == [
        (utc_timestamp("09:17:04"), 1),
        (utc_timestamp("09:34:08"), 2),
    ]


def test_compare_with_previous_spans_block_boundaries():
    timestamps = [utc_timestamp(f"0{hour}:00") for hour in range(4)]
    input_df = make_df(
        "sheet_id bigint, poll_ts timestamp, x string", zip([1] * 4, timestamps, "aaba")
    )
    compared_df = compare_with_previous(input_df, input_df.drop("x"), block_size=2)
    assert to_multiset(compared_df, "x", "block", "before", "at") == Counter(
        [
            ("a", 0, (timestamps[1],), (timestamps[1],)),
            ("a", 1, (timestamps[2],), (timestamps[3],)),
            ("b", 1, (timestamps[3],), (timestamps[2],)),
        ]
    )


def test_change_feed_avoids_shuffling_every_grid_row_or_cell():
    labels = [str(TODAY - timedelta(days=days_ago)) for days_ago in range(60)]
    grid_rows = []
    for minute in range(50):
        data_rows = [[f"Ward {n}", str(minute // 25), *["7"] * 59] for n in range(40)]
        grid_rows += make_daily_poll(
            utc_timestamp(f"09:{minute:02}"), labels, *data_rows
        )
    with recorded_shuffles() as shuffles:
        change_feed_df = materialize(
            build_change_feed(make_df(DAILY_GRID, grid_rows).coalesce(1))
        )
    assert to_multiset(change_feed_df, "poll_ts", "rec_dt", "kind") == {
        (utc_timestamp("09:25"), TODAY, "raised"): 40
    }
    assert max(shuffle.n_rows for shuffle in shuffles) == 2 * 40


def test_change_feed_sums_include_unchanged_cells_for_duplicate_dates_or_territories():
    single_label = LABELS[2:]
    duplicate_labels = LABELS[2:] * 2
    edits = [
        [
            (duplicate_labels, ["Avia", "1", "2"]),
            (duplicate_labels, ["Avia", "1", "5"]),
        ],
        [(single_label, ["Avia", "1"]), (duplicate_labels, ["Avia", "1", "1"])],
        [(single_label, ["Avia", "1"]), (single_label, ["Avia", "1"], ["Avia", "1"])],
        [(single_label, ["Avia", "1"], ["Avia", "2"]), (single_label, ["Avia", "2"])],
        [(single_label, ["Avia", "1"], ["Avia", "1"]), (single_label,)],
        [(LABELS[:1], ["Avia"]), (LABELS[:2], ["Avia"])],
    ]
    grid_rows = []
    for sheet_id, (old, new) in enumerate(edits):
        grid_rows += make_daily_poll(utc_timestamp("09:00"), *old, sheet=sheet_id)
        grid_rows += make_daily_poll(utc_timestamp("10:00"), *new, sheet=sheet_id)
    change_feed_df = build_change_feed(make_df(DAILY_GRID, grid_rows)).orderBy(
        "sheet_id"
    )
    sums = rows(change_feed_df, "old_value", "new_value")
    assert sums == [(3, 6), (1, 2), (1, 2), (3, 2), (2, None), (None, 0)]


def test_pack_unpack_round_trip():
    arrays = [
        None,
        [],
        [""],
        ["", ""],
        [None],
        ["1", None],
        ["é", "", "2", ""],
        [f"a{SEPARATOR}b"],
    ]
    cells_df = make_df("cells array<string>", [(cells,) for cells in arrays])
    packed_df = materialize(cells_df.select(pack(F.col("cells")).alias("packed")))
    assert to_multiset(packed_df.select(unpack(F.col("packed")))) == to_multiset(
        cells_df
    )


def test_parses_metrics_from_home_rows():
    data_rows = [
        make_home_line("Avia", "1,234", "5", "", "n/a", "10,000", "1,229"),
        make_home_line("TOTAL ", "7"),
        *[make_home_line(name, *["1"] * 6) for name in ("", " \u00a0", "0", None)],
        [],
        None,
    ]
    metrics_df = parse_metrics_rows(
        make_df(HOME_GRID, make_home_poll(utc_timestamp("12:00"), *data_rows) * 2)
    )
    assert rows(metrics_df.orderBy("row_idx"), "rec_territory", *MEASURES) == [
        ("Avia", 1234, 5, 0, 0, 10000, 1229),
        ("TOTAL ", 7, 0, 0, 0, 0, 0),
    ]


def test_custom_layout_with_home_layout_matches_normalize_home(spark, messy_dir):
    custom_df = cleaning.custom_layout(spark, messy_dir, HOME_LAYOUT)
    assert to_multiset(custom_df) == to_multiset(
        cleaning.normalize_home(spark, messy_dir)
    )
