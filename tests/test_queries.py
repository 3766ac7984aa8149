"""Test every catalog query against its reference SQL on realistic, messy and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tallywatch import schemas
from tallywatch.queries import sql
from tallywatch.queries.catalog import all_queries
from tests.helpers import (
    TODAY,
    assert_matches_sql,
    utc_timestamp,
    make_daily_poll,
    make_home_line,
    make_home_poll,
    get_executed_plan,
    write_tables,
)

QUERIES = all_queries()
SQL_NAME_BY_QUERY = {name: name for name in QUERIES if name in sql.names()} | {
    "stream_monitor": "monitor_run",
    "stream_monitor_from_payloads": "monitor_from_payloads",
    "stream_daily_history": "unseen_daily_values",
    "stream_home_history": "unseen_home_figures",
}

OVERSIZED_SHEET = 99


@pytest.fixture(scope="module")
def empty_dir(messy, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in messy}
    )


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently as each mostly idles on tiny tables."""
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected = {callspec.params.get("query") for callspec in callspecs if callspec}
    pool = ThreadPoolExecutor(4)
    names = [name for name in QUERIES if name in selected]
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query(query, data_dir, started):
    result_df = started[query].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        get_executed_plan(result_df),
    )
    if query in SQL_NAME_BY_QUERY:
        assert_matches_sql(result_df, SQL_NAME_BY_QUERY[query], data_dir)
    else:
        result_df.toArrow().validate(full=True)


def test_sum_overflow_does_not_fail_queries_or_affect_other_sheets(
    spark, messy, messy_dir, tmp_path
):
    huge, sheet = 9 * 10**31, OVERSIZED_SHEET
    days = [TODAY - timedelta(days=offset) for offset in range(4)]
    values = {
        "Twice": [huge, huge],
        "Once": [huge],
        "Also": [huge],
        "Both": [huge, -huge] * 2,
    }
    facts = [
        (day, name, n)
        for day in days
        for name, counts in values.items()
        for n in counts
    ]
    metrics = [(name, n, huge, huge, -huge, 1, -n) for _, name, n in facts[:6]]
    snapshot_rows = [*facts, (TODAY, "X", -huge)]
    lines = [["Twice", "9e31", "9e31"]] * 2

    def add_row_metadata(rows):
        return [
            (50_000 + n, utc_timestamp("09:00", days[n % 4]), sheet, *row)
            for n, row in enumerate(rows)
        ]

    extra_rows = {
        schemas.DAILY_GRID: [
            row
            for n, time_str in enumerate(["09:00", "09:10", "09:20"])
            for row in make_daily_poll(
                utc_timestamp(time_str), ["3/16/24", "3/17/24"], *lines[:n], sheet=sheet
            )
        ],
        schemas.HOME_GRID: make_home_poll(
            utc_timestamp("09:00"), *[make_home_line("Twice", "9e31")] * 2, sheet=sheet
        ),
        schemas.DAILY_SNAPSHOT: [
            (sheet, utc_timestamp("08:00"), *row) for row in snapshot_rows
        ],
        schemas.HOME_SNAPSHOT: [
            (sheet, utc_timestamp("08:00"), *row) for row in metrics
        ],
        schemas.DAILY_HISTORY: add_row_metadata(facts),
        schemas.HOME_HISTORY: add_row_metadata(metrics[1:]),
        schemas.LEDGER: add_row_metadata([*facts, (TODAY, "X", huge)]),
    }
    overflow_dir = write_tables(
        tmp_path, {table: messy[table] + extra_rows.get(table, []) for table in messy}
    )

    def check_query(name):
        result_df = QUERIES[name](spark, overflow_dir)
        result_df.toArrow()
        # Skip the comparison for sort_daily: its row positions are global across all sheets.
        if (
            name in SQL_NAME_BY_QUERY
            and "sheet_id" in result_df.columns
            and name != "sort_daily"
        ):
            assert_matches_sql(
                result_df.where(f"sheet_id != {sheet}"),
                SQL_NAME_BY_QUERY[name],
                messy_dir,
            )

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_query, name) for name in QUERIES}
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
