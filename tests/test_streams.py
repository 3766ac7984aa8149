"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import json
import random
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallywatch import schemas
from tallywatch.plans.snapshots import HOME_BY_LINE
from tallywatch.plans.startup import create_tables
from tallywatch.queries.sql import statement
from tallywatch.schemas import (
    DAILY_GRID,
    FETCH_LOG,
    HOME_GRID,
    LEDGER,
    PAYLOADS,
    SEND_LOG,
)
from tallywatch.sources.landing import stream_landing, write_landing
from tallywatch.sources.tables import stream_table
from tallywatch.streaming import deliveries, fetches, ledger, monitor, runner, threads
from tallywatch.streaming.runner import CATCH_UP
from tests.helpers import (
    TODAY,
    assert_matches_sql,
    utc_timestamp,
    to_multiset,
    collect_tables,
    make_daily_poll,
    make_df,
    recorded_shuffles,
    rows,
    run_sql,
    stopped_after_publishing,
    stopped_before,
    write_tables,
)

N_BATCHES = 3


def split_into_ordered_batches(records, sort_key):
    """Split rows into batches ordered by ``sort_key``, keeping equal keys in the same batch."""
    sorted_keys = sorted({sort_key(row) for row in records})
    batch_by_key = {
        key: n * N_BATCHES // len(sorted_keys) for n, key in enumerate(sorted_keys)
    }
    return [
        [row for row in records if batch_by_key[sort_key(row)] == n]
        for n in range(N_BATCHES)
    ]


def by_poll_time(row):
    return row[1]


def whole_polls_shuffled(row):
    return random.Random(str(row[:2])).random()


def split_round_robin(records):
    return [records[n::N_BATCHES] for n in range(N_BATCHES)]


def replay_first_batch(batches):
    return [*batches[:-1], batches[-1] + batches[0]]


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def feed(spark, store, landing):
    def run_batches(start_query, batches_by_table, crash=True):
        """Restart the query per batch. With ``crash``, fail the second after writing and retry it."""
        for n in range(N_BATCHES):
            write_tables(
                landing,
                {table: batches[n] for table, batches in batches_by_table.items()},
            )
            streams = [
                stream_table(spark, landing, table) for table in batches_by_table
            ]
            if crash and n == 1:
                expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
                with stopped_after_publishing(), expect_failure:
                    start_query(*streams, store, interval=CATCH_UP).awaitTermination()
            start_query(*streams, store, interval=CATCH_UP).awaitTermination()

    return run_batches


def test_streaming_monitor_matches_batch_run(
    feed, store, landing, messy, monitored, monkeypatch
):
    monkeypatch.setattr(runner, "FOLDERS_BEFORE_COMPACTION", 2)
    grid_tables = (DAILY_GRID, HOME_GRID)
    write_tables(
        landing,
        {
            table: records
            for table, records in messy.items()
            if table not in grid_tables
        },
    )
    feed(
        lambda *_, interval: monitor.start_monitor(store, landing, interval=interval),
        {
            table: replay_first_batch(
                split_into_ordered_batches(messy[table], by_poll_time)
            )
            for table in grid_tables
        },
    )
    assert collect_tables(store) == collect_tables(monitored)


def test_monitor_processes_new_polls_while_running(store, landing, messy):
    write_tables(landing, {table: [] for table in messy})
    query = monitor.start_monitor(store, landing, interval=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        write_tables(
            landing,
            {
                DAILY_GRID: make_daily_poll(
                    utc_timestamp("09:00"), ["3/17/24"], ["Avia", "1"]
                )
            },
        )
        deadline = time.monotonic() + 120
        while store.read(schemas.OUTBOX).isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(store.read(schemas.OUTBOX), "status") == {
        ("First case reported in  #avia.",): 2
    }


def test_payload_monitor_outbox_matches_sql(feed, store, messy, messy_dir):
    batches = replay_first_batch(
        split_into_ordered_batches(messy[PAYLOADS], lambda row: row[2])
    )
    feed(
        partial(monitor.start_payload_monitor, data_dir=messy_dir), {PAYLOADS: batches}
    )
    outbox_df = store.read(schemas.OUTBOX).drop("post_id", "media", "payload")
    assert_matches_sql(outbox_df, "monitor_from_payloads", messy_dir)


def test_burst_split_across_files_is_fully_withheld(store, tmp_path, caplog):
    poll = make_daily_poll(
        utc_timestamp("09:00"), ["3/17/24"], *[[f"t{n}", "1"] for n in range(12)]
    )
    for chunk in (poll[:9], poll[9:]):
        data_dir = write_tables(
            tmp_path / "two words", {DAILY_GRID: chunk, HOME_GRID: []}
        )
    monitor.start_monitor(store, data_dir, interval=CATCH_UP).awaitTermination()
    assert (store.read(LEDGER).count(), store.read(schemas.OUTBOX).count()) == (12, 0)
    assert "withheld 12 changes of sheet 1" in caplog.text


def test_landing_monitor_journals_each_poll_exactly_once(
    spark, store, landing, tmp_path, caplog
):
    def write_responses(*responses):
        payloads = [
            (1, tab, utc_timestamp(poll_time), body)
            for tab, poll_time, body in responses
        ]
        write_landing(make_df(PAYLOADS, payloads), landing)

    def make_body(date_label, n_rows):
        poll = make_daily_poll(
            utc_timestamp("09:00"),
            [date_label],
            *[[f"t{n}", "1"] for n in range(n_rows)],
        )
        return json.dumps({"values": [row[3] for row in poll]})

    def start_query(interval):
        landing_df = stream_landing(spark, landing)
        return monitor.start_landing_monitor(
            landing_df, store, str(tmp_path), interval=interval
        )

    query = start_query(timedelta(milliseconds=200))
    valid_response = ("daily", "09:00", make_body("3/17/24", 2))
    try:
        write_responses(
            valid_response,
            ("home", "09:00", make_body("", 1)),
            ("other", "09:00", None),
        )
        while store.read(schemas.PAYLOAD_RECEIPTS).count() < 3:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    write_responses(
        valid_response,
        ("home", "08:00", make_body("", 1)),
        ("daily", "09:01", None),
        ("daily", "09:02", make_body("soon", 2)),
        ("daily", "09:03", make_body("3/17/24", 13)),
    )
    with stopped_before(schemas.JOURNAL), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query(CATCH_UP).awaitTermination()
    start_query(CATCH_UP).awaitTermination()

    assert rows(
        store.read(schemas.JOURNAL).orderBy("tab", "poll_ts").drop(*schemas.POLL_KEY)
    ) == [
        ("daily", "applied", None, 2, 4),
        ("daily", "failed", "no_body", 0, 0),
        ("daily", "rejected", "bad_label", 0, 0),
        ("daily", "withheld", None, 11, 0),
        ("home", "history_only", None, 0, 0),
        ("home", "applied", None, 0, 0),
    ]
    assert store.read(schemas.OUTBOX).count() == 4
    assert to_multiset(store.read(schemas.CORRUPT_LANDINGS), "tab") == {
        ("daily",): 1,
        ("other",): 1,
    }
    assert "1 fetches failed, 1 polls rejected, 1 polls withheld" in caplog.text


def test_ingest_handles_out_of_order_payloads(feed, store, messy, messy_dir):
    feed(monitor.start_ingest, {PAYLOADS: split_round_robin(messy[PAYLOADS])})
    assert_matches_sql(
        store.read(schemas.PAYLOAD_RECEIPTS), "stream_payloads", messy_dir
    )
    assert_matches_sql(store.read(schemas.GRID_ROWS), "ingest_payloads", messy_dir)


def test_daily_history_handles_out_of_order_polls(feed, store, messy, messy_dir):
    initial_index = create_tables(store, messy_dir).index()
    batches = replay_first_batch(
        split_into_ordered_batches(messy[DAILY_GRID], whole_polls_shuffled)
    )
    feed(monitor.start_daily_history, {DAILY_GRID: batches})
    appended_df = store.written_since(initial_index, schemas.DAILY_HISTORY)
    key_cols = schemas.DAILY_HISTORY_KEY
    assert to_multiset(appended_df, *key_cols) == to_multiset(
        run_sql(statement("unseen_daily_values"), messy_dir), *key_cols
    )
    normalized_rows = to_multiset(
        run_sql(statement("normalize_daily"), messy_dir), *key_cols, "poll_ts"
    )
    assert to_multiset(appended_df, *key_cols, "ts") <= normalized_rows


def test_home_history_handles_out_of_order_rows(feed, store, messy, messy_dir):
    initial_index = create_tables(store, messy_dir).index()
    feed(monitor.start_home_history, {HOME_GRID: split_round_robin(messy[HOME_GRID])})
    appended_df = store.written_since(initial_index, schemas.HOME_HISTORY)
    key_cols = schemas.HOME_HISTORY_KEY
    assert to_multiset(appended_df, *key_cols) == to_multiset(
        run_sql(statement("unseen_home_figures"), messy_dir), *key_cols
    )


def test_home_snapshot_handles_out_of_order_polls(feed, store, messy, messy_dir):
    batches = replay_first_batch(
        split_into_ordered_batches(messy[HOME_GRID], whole_polls_shuffled)
    )
    feed(monitor.start_home_lines, {HOME_GRID: batches})
    assert_matches_sql(HOME_BY_LINE.read(store), "stream_home_snapshot", messy_dir)


def test_ledger_handles_lag_between_sheets(feed, store, messy, messy_dir):
    batches = split_into_ordered_batches(
        messy[DAILY_GRID], lambda row: row[1] + timedelta(hours=13) * (row[0] % 3)
    )
    feed(ledger.start_ledger, {DAILY_GRID: replay_first_batch(batches)})
    posts_df = store.read(LEDGER).select(
        "sheet_id", "ts", "rec_dt", "rec_territory", "rec_value"
    )
    assert_matches_sql(posts_df, "stream_ledger", messy_dir)


def test_ledger_evicts_state_for_old_dates_per_sheet(store):
    tomorrow = TODAY + timedelta(days=1)
    for sheet_id, day in ((1, TODAY), (2, TODAY), (1, tomorrow)):
        poll = make_daily_poll(
            utc_timestamp("09:00", day), [str(day)], ["Avia", "1"], sheet=sheet_id
        )
        ledger.update_ledger(store, make_df(DAILY_GRID, poll))
    retained_keys = rows(store.read(schemas.OPEN_MARKS), "sheet_id", "rec_dt")
    assert sorted(retained_keys) == [(1, tomorrow), (2, TODAY)]


def test_daily_job_processes_polls_in_arrival_order(feed, store, messy, messy_dir):
    batches = replay_first_batch(
        split_into_ordered_batches(messy[DAILY_GRID], lambda row: (row[4], row[1]))
    )
    feed(monitor.start_daily_job_as_landed, {DAILY_GRID: batches})
    assert_matches_sql(store.read(schemas.POLL_ROUTES), "stream_late_polls", messy_dir)
    expected_keys = rows(
        run_sql(statement("normalize_daily"), messy_dir), *schemas.DAILY_HISTORY_KEY
    )
    assert to_multiset(
        store.read(schemas.DAILY_HISTORY), *schemas.DAILY_HISTORY_KEY
    ) == dict.fromkeys(expected_keys, 1)


def test_fetch_health_handles_out_of_order_rows(feed, store, messy, messy_dir):
    feed(fetches.start_fetch_health, {FETCH_LOG: split_round_robin(messy[FETCH_LOG])})
    assert_matches_sql(
        store.read(schemas.FETCH_HEALTH), "stream_fetch_health", messy_dir
    )


def test_late_posts_merge_threads(feed, store, messy, messy_dir):
    feed(threads.start_threads, {LEDGER: split_round_robin(messy[LEDGER])})
    assert_matches_sql(threads.read_threads(store), "stream_post_sessions", messy_dir)


def test_delivery_join_handles_attempts_arriving_before_posts(
    feed, store, messy, messy_dir
):
    batches_by_table = {
        table: split_round_robin(messy[table]) for table in (LEDGER, SEND_LOG)
    }
    feed(partial(deliveries.start_deliveries, salts=3), batches_by_table, crash=False)
    assert_matches_sql(
        deliveries.read_deliveries(store), "stream_delivery_join", messy_dir
    )


def test_monitor_shuffle_bytes_per_value_are_bounded(store, tmp_path):
    date_labels = [str(TODAY - timedelta(days=days_ago)) for days_ago in range(60)]
    grid_rows = [[f"Ward {n}", "3" if n < 2 else "0", *["7"] * 59] for n in range(200)]
    tables = {
        DAILY_GRID: make_daily_poll(utc_timestamp("09:00"), date_labels, *grid_rows),
        HOME_GRID: [],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    with recorded_shuffles() as shuffles:
        monitor.start_monitor(store, data_dir, interval=CATCH_UP).awaitTermination()
    assert to_multiset(store.read(schemas.OUTBOX), "territory") == {
        ("Ward 0",): 2,
        ("Ward 1",): 2,
    }
    assert store.read(schemas.DAILY_HISTORY).count() == 200 * 60
    assert 0 < sum(shuffle.n_bytes for shuffle in shuffles) < 40 * 200 * 60
