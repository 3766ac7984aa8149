"""Test that jobs write complete results to the store and are idempotent across failures and reruns."""

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.operators.changes import detect_snapshot_changes
from tallywatch.operators.daily import DailyPolls
from tallywatch.plans import daily, exports, home, startup, upkeep
from tallywatch.plans.monitor import Monitor
from tallywatch.plans.snapshots import DAILY, HOME
from tallywatch.queries.sql import statement
from tallywatch.schemas import DAILY_GRID, DAILY_SNAPSHOT, HOME_GRID, LEDGER, OUTBOX
from tallywatch.settings import LENIENT
from tallywatch.sources.store import Run, Store
from tallywatch.sources.tables import SchemaError, read_table, read_tables
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    utc_timestamp,
    to_multiset,
    collect_tables,
    make_daily_poll,
    make_df,
    make_home_line,
    make_home_poll,
    recorded_shuffles,
    rows,
    run_sql,
    stopped_before,
)


def run_monitor(store, data_dir):
    grid_dfs = read_tables(store.spark, data_dir, DAILY_GRID, HOME_GRID)
    Monitor.start(store, data_dir).apply_grids(*grid_dfs)


def test_monitor_populates_all_tables(monitored, messy, messy_dir):
    def get_expected_rows(name, *columns):
        return to_multiset(run_sql(statement(name), messy_dir), *columns)

    assert_matches_sql(DAILY.read(monitored), "daily_snapshot", messy_dir)
    assert_matches_sql(HOME.read(monitored), "home_snapshot", messy_dir)
    history_tables = {
        "daily_history": schemas.DAILY_HISTORY,
        "home_history": schemas.HOME_HISTORY,
    }
    for name, table in history_tables.items():
        assert to_multiset(
            monitored.read(table), *table.columns[1:]
        ) == get_expected_rows(name, *table.columns[1:])

    change_key = ("poll_ts", *schemas.DAILY_HISTORY_KEY)
    inserted_posts = to_multiset(monitored.read(LEDGER)) - Counter(messy[LEDGER])
    assert Counter(post[1:] for post in inserted_posts) == get_expected_rows(
        "process_daily", *change_key
    )
    suppressed = run_sql(
        f"FROM ({statement('process_daily')}) WHERE suppressed", messy_dir
    )
    assert (
        to_multiset(monitored.read(schemas.WITHHELD_CHANGES), *change_key)
        == to_multiset(suppressed, *change_key)
        != {}
    )

    rejected_sql = f"""
        SELECT DISTINCT sheet_id, poll_ts, row_idx, cells, verdict, bad_position, bad_label
        FROM daily_grid JOIN ({statement("validate_polls")}) USING (sheet_id, poll_ts)
        WHERE verdict <> 'accepted'
    """
    assert (
        to_multiset(monitored.read(schemas.REJECTED_ROWS))
        == to_multiset(run_sql(rejected_sql, messy_dir))
        != {}
    )


def test_ids_are_unique_and_outbox_references_ledger_posts(monitored):
    for table in (schemas.DAILY_HISTORY, schemas.HOME_HISTORY, LEDGER):
        assert set(to_multiset(monitored.read(table), "id").values()) == {1}
    messages = to_multiset(monitored.read(OUTBOX), "post_id", "poll_ts", "territory")
    assert set(messages.values()) == {2}
    assert set(messages) <= set(
        rows(monitored.read(LEDGER), "id", "ts", "rec_territory")
    )


def test_monitor_is_idempotent_across_failures_and_reruns(store, monitored, messy_dir):
    for table in (schemas.HOME_SNAPSHOT, LEDGER, DAILY_SNAPSHOT, OUTBOX):
        with stopped_before(table), pytest.raises(Stopped):
            run_monitor(store, messy_dir)
    run_monitor(store, messy_dir)
    assert collect_tables(store) == collect_tables(monitored)

    committed_index = store.index()
    run_monitor(store, messy_dir)
    assert store.index() == committed_index


def test_failed_payloads_are_quarantined_without_changing_state(
    spark, store, messy_dir
):
    monitor = Monitor.start(store, messy_dir)
    payloads_df = read_table(spark, messy_dir, schemas.PAYLOADS)
    initial_state = collect_tables(store, schemas.STATE_TABLES)
    monitor.apply_payloads(payloads_df.where(~F.col("body").contains('"range"')))
    assert collect_tables(store, schemas.STATE_TABLES) == initial_state
    assert not store.read(schemas.FAILED_PAYLOADS).isEmpty()

    monitor.apply_payloads(payloads_df)
    committed_index = store.index()
    monitor.apply_payloads(payloads_df)
    assert store.index() == committed_index
    outbox_df = monitor.outbox().drop("post_id", "media", "payload")
    assert_matches_sql(outbox_df, "monitor_from_payloads", messy_dir)


def test_suppressed_burst_is_recorded_and_not_alerted_later(store):
    data_rows = [[f"t{n}", "1"] for n in range(11)]
    for poll_time, expected_changes in (("09:00", {(True,): 11}), ("09:01", {})):
        grid_df = make_df(
            DAILY_GRID,
            make_daily_poll(utc_timestamp(poll_time), ["3/17/24"], *data_rows),
        )
        assert (
            to_multiset(daily.run_daily_job(store, grid_df), "suppressed")
            == expected_changes
        )


def test_history_is_deduplicated_and_snapshot_holds_latest_poll(store):
    values_by_time = {"09:00": "5", "09:01": "+5.0", "09:02": "7", "09:03": "5"}
    grid_rows = [
        row
        for ts, n in values_by_time.items()
        for row in make_daily_poll(utc_timestamp(ts), ["3/17/24"], ["Avia", n])
    ]
    daily.run_daily_job(store, make_df(DAILY_GRID, grid_rows))
    history_df = store.read(schemas.DAILY_HISTORY)
    assert dict(rows(history_df, "rec_value", "ts")) == {
        5: utc_timestamp("09:00"),
        7: utc_timestamp("09:02"),
    }
    assert rows(DAILY.read(store), "rec_value", "poll_ts") == [
        (5, utc_timestamp("09:03"))
    ]


def test_history_lookup_skips_values_already_in_snapshot(store, monkeypatch):
    def make_poll_df(poll_time, *counts):
        return make_df(
            DAILY_GRID,
            make_daily_poll(
                utc_timestamp(poll_time), ["3/16/24", "3/17/24"], ["Avia", *counts]
            ),
        )

    daily.run_daily_job(store, make_poll_df("09:00", "1", "2"))
    lookups, original_stored = [], Run.stored

    def spy_on_stored(run, table, like=None):
        if table == schemas.DAILY_HISTORY:
            lookups.append(sorted(value for value, in rows(like, "rec_value")))
        return original_stored(run, table, like)

    monkeypatch.setattr(Run, "stored", spy_on_stored)
    daily.run_daily_job(store, make_poll_df("09:01", "1", "3"))
    daily.refresh_snapshot(store, make_poll_df("09:02", "1", "4"))
    daily.run_daily_job(store, make_poll_df("09:03", "1", "4"))
    assert lookups == [[3], [1, 4]]
    assert sorted(rows(store.read(schemas.DAILY_HISTORY), "rec_value")) == list(
        zip([1, 2, 3, 4])
    )


def test_lenient_monitor_writes_outbox_and_cleans_up_scratch_tables(
    spark, store, tmp_path
):
    def list_scratch_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("tallywatch-*/table-*")
        )

    labels = ["12.3.2024", "13.3.2024", "17. 3."]
    initial_dirs = list_scratch_dirs()
    Monitor.start(store, str(tmp_path), LENIENT).apply_grids(
        make_df(
            DAILY_GRID,
            make_daily_poll(
                utc_timestamp("09:00"), labels, ["Off Chile", "1", "", "2"]
            ),
        ),
        make_df(
            HOME_GRID,
            make_home_poll(utc_timestamp("09:00"), make_home_line("Chile", "3")),
        ),
    )
    status = "2 new cases reported today in 🇨🇱 #offchile. Raises total to 3."
    assert to_multiset(store.read(OUTBOX), "status") == {(status,): 2}
    assert list_scratch_dirs() == initial_dirs


def test_full_compaction_preserves_rows_and_is_idempotent(
    spark, store, messy_dir, monitored
):
    grid_dfs = read_tables(spark, messy_dir, DAILY_GRID, HOME_GRID)
    for cutoff_ts in (utc_timestamp("10:00"), utc_timestamp("23:00")):
        batch_dfs = [
            grid_df.where(F.col("poll_ts") < cutoff_ts) for grid_df in grid_dfs
        ]
        Monitor.start(store, messy_dir).apply_grids(*batch_dfs)
    upkeep.compact(store)
    run_monitor(store, messy_dir)
    upkeep.compact(store, fully=True)
    compacted_index = store.index()
    upkeep.compact(store, fully=True)
    assert store.index() == compacted_index
    assert collect_tables(store) == collect_tables(monitored)
    assert store.read(DAILY_SNAPSHOT).count() == DAILY.read(store).count()


def test_late_arriving_poll_does_not_repopulate_emptied_sheet(store):
    for poll_time, data_rows in (
        ("09:00", [["Avia", "1"]]),
        ("11:00", []),
        ("10:00", [["Avia", "2"]]),
    ):
        daily.refresh_snapshot(
            store,
            make_df(
                DAILY_GRID,
                make_daily_poll(utc_timestamp(poll_time), ["3/17/24"], *data_rows),
            ),
        )
        upkeep.compact(store)
    assert DAILY.read(store).isEmpty()


def test_home_job_rejects_null_poll_timestamp(store):
    with pytest.raises(SchemaError, match="poll_ts"):
        home.run_home_job(
            store,
            make_df(
                HOME_GRID, [(1, None, 3, ["", "", "Avia"], utc_timestamp("09:00"))]
            ),
        )
    assert store.index().version == 0


def test_rebuild_ledger_overwrites_existing_ledger(spark, store, messy_dir):
    polls = DailyPolls.of(read_table(spark, messy_dir, DAILY_GRID))
    posts_df = daily.rebuild_ledger(startup.create_tables(store, messy_dir), polls)
    daily.rebuild_ledger(store, polls)
    assert to_multiset(store.read(LEDGER)) == to_multiset(posts_df, *LEDGER.columns)


def test_state_load_is_complete_and_idempotent(spark, store, messy, messy_dir):
    state = startup.read_state(spark, messy_dir)
    committed_index = startup.load_tables(store, state).index()
    assert startup.load_tables(store, state).index() == committed_index
    assert startup.create_tables(store, messy_dir).index() == committed_index
    for table in schemas.STATE_TABLES:
        assert to_multiset(store.read(table)) == Counter(messy[table])


def test_state_load_rejects_schema_violations(spark, store, messy_dir):
    state = startup.read_state(spark, messy_dir)
    for invalid_df in (
        state[LEDGER].drop("ts"),
        state[LEDGER].withColumn("rec_value", F.lit(1.0)),
        state[LEDGER].withColumn(
            "rec_territory", F.nullif("rec_territory", F.lit("Avia"))
        ),
    ):
        with pytest.raises(SchemaError, match=LEDGER.name):
            startup.load_tables(store, state | {LEDGER: invalid_df})
    assert store.index().version == 0


def test_interrupted_polls_are_alerted_and_recovered_exactly_once(
    spark, store, messy_dir
):
    baseline_store = startup.create_tables(Store.scratch(spark), messy_dir)
    upkeep.recover_interrupted_polls(baseline_store)

    monitor = Monitor.start(store, messy_dir)
    monitor.announce_snapshot()
    with stopped_before(LEDGER), pytest.raises(Stopped):
        upkeep.recover_interrupted_polls(store)
    monitor.announce_snapshot()
    upkeep.recover_interrupted_polls(store)

    assert upkeep.recover_interrupted_polls(store).isEmpty()
    assert collect_tables(store, schemas.STATE_TABLES) == collect_tables(
        baseline_store, schemas.STATE_TABLES
    )
    assert_matches_sql(monitor.outbox().drop("post_id"), "outbox_fanout", messy_dir)
    assert set(rows(monitor.outbox(), "post_id")) <= set(rows(store.read(LEDGER), "id"))


def test_archiving_preserves_posts_and_alerts(store, messy, messy_dir):
    snapshot_df = DAILY.read(startup.create_tables(store, messy_dir))
    expected_changes = to_multiset(
        detect_snapshot_changes(snapshot_df, store.read(LEDGER))
    )
    with stopped_before(LEDGER), pytest.raises(Stopped):
        upkeep.archive_old_posts(store)
    upkeep.archive_old_posts(store)
    committed_index = store.index()
    upkeep.archive_old_posts(store)

    assert store.index() == committed_index
    assert all(
        "/rec_dt=" in folder
        for folder in committed_index.folders(schemas.LEDGER_ARCHIVE)
    )
    all_posts_df = store.read(LEDGER).union(store.read(schemas.LEDGER_ARCHIVE))
    assert to_multiset(all_posts_df) == Counter(messy[LEDGER])
    assert (
        to_multiset(detect_snapshot_changes(snapshot_df, store.read(LEDGER)))
        == expected_changes
    )


@pytest.mark.usefixtures("many_partitions")
def test_sorted_export_is_globally_ordered_across_files(spark, messy_dir, tmp_path):
    exports.export_sorted(
        read_table(spark, messy_dir, DAILY_SNAPSHOT), str(tmp_path / "sorted")
    )
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    positions = [
        n
        for part_file in part_files
        for (n,) in rows(pq.read_table(part_file), "position")
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_matrix_csv_round_trip(spark, messy_dir, tmp_path):
    matrix_df = exports.pivot_to_matrix(read_table(spark, messy_dir, DAILY_SNAPSHOT))
    exports.write_matrix_csv(matrix_df, str(tmp_path / "matrix"))
    records = Counter()
    for part_file in (tmp_path / "matrix").glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records.update(
                (int(r[0]), int(r[1]), tuple(r[2:])) for r in csv.reader(csv_file)
            )
    assert records == to_multiset(matrix_df)


@pytest.mark.parametrize(
    ("n_polled", "n_shuffled"), [(10, 10 + 5), (120_000, 120_000 + 1_000)]
)
def test_history_lookup_shuffles_values_once(spark, store, n_polled, n_shuffled):
    def append_value_range(start, end):
        records_df = spark.range(start, end).select(
            F.lit(1).cast("long").alias("sheet_id"),
            F.lit(utc_timestamp("09:00").date()).alias("rec_dt"),
            F.lit("Avia").alias("rec_territory"),
            F.col("id").cast(schemas.DECIMAL_TYPE).alias("rec_value"),
            F.lit(utc_timestamp("09:00")).alias("ts"),
        )
        with store.run() as run:
            return DAILY.extend_history(
                run, schemas.DAILY_HISTORY, records_df, schemas.DAILY_HISTORY_KEY
            )

    append_value_range(5, 1_005)
    with recorded_shuffles() as shuffles:
        inserted_df = append_value_range(0, n_polled)
    assert to_multiset(inserted_df, "rec_value") == {
        (n,): 1 for n in range(n_polled) if not 5 <= n < 1_005
    }
    assert (
        sum(shuffle.n_rows for shuffle in shuffles if "rec_value" in shuffle.columns)
        == n_shuffled
    )
