import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallywatch.plans.upkeep import compact
from tallywatch.schemas import DAILY_HISTORY, SHEET_BUCKET, Table
from tallywatch.session import overridden, run_concurrently
from tallywatch.sources.scope import SHEET_ID_RANGE_SIZE
from tallywatch.sources.scratch import materialize, get_shared_folder
from tallywatch.sources.store import Store
from tallywatch.sources.tables import SchemaError
from tests.helpers import (
    TODAY,
    utc_timestamp,
    to_multiset,
    make_df,
    get_executed_plan,
    rows,
)

NOTES_TABLE = Table("notes", "sheet_id bigint NOT NULL, text string")
PARTITIONED_TABLE = Table("by_text", NOTES_TABLE.ddl, partition_by=("text",))


def append(store, table, *records):
    with store.run() as run:
        run.append(table, make_df(table, records))


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(NOTES_TABLE).dtypes == [
        ("sheet_id", "bigint"),
        ("text", "string"),
    ]
    assert store.read(NOTES_TABLE).isEmpty()


def test_run_commits_writes_atomically(store):
    with pytest.raises(InterruptedError), store.run() as run:
        run.append(NOTES_TABLE, make_df(NOTES_TABLE, [(1, "lost")]))
        raise InterruptedError
    with store.run() as run:
        run.append(NOTES_TABLE, make_df(NOTES_TABLE, [(1, "kept")]))
        run.append(PARTITIONED_TABLE, make_df(NOTES_TABLE, [(2, "a/b*{c}")]))
        assert store.read(NOTES_TABLE).isEmpty()

    assert rows(store.read(NOTES_TABLE)) == [(1, "kept")]
    assert rows(store.read(PARTITIONED_TABLE)) == [(2, "a/b*{c}")]
    assert len(store.unused_folders(NOTES_TABLE)) == 1


def test_overwriting_table_from_itself_preserves_reader_snapshot(store):
    append(store, NOTES_TABLE, (1, "a"), (2, "b"))
    original_df = store.read(NOTES_TABLE)
    with store.run() as run:
        run.replace(NOTES_TABLE, original_df.where("sheet_id = 2"))
    assert (original_df.count(), rows(store.read(NOTES_TABLE))) == (2, [(2, "b")])


def test_copied_store_is_independent_of_original(spark, store, tmp_path):
    append(store, PARTITIONED_TABLE, (1, "a"))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "a copy"))
    )
    assert rows(copied_store.read(PARTITIONED_TABLE)) == [(1, "a")]
    assert set(copied_store.read(PARTITIONED_TABLE).inputFiles()).isdisjoint(
        store.read(PARTITIONED_TABLE).inputFiles()
    )
    assert copied_store.unused_folders(PARTITIONED_TABLE) == []


def test_run_with_commit_conflict_publishes_no_writes(store):
    with pytest.raises(FileExistsError), store.run() as stale_run:
        stale_run.append(NOTES_TABLE, make_df(NOTES_TABLE, [(1, "slow")]))
        append(store, NOTES_TABLE, (1, "fast"))
    assert rows(store.read(NOTES_TABLE)) == [(1, "fast")]


def test_rejects_rows_that_violate_schema(store):
    with pytest.raises(SchemaError, match="sheet_id is int"), store.run() as run:
        run.append(NOTES_TABLE, make_df("sheet_id int, text string", [(1, "a")]))
    with pytest.raises(Exception, match="null in not-null column sheet_id"):
        append(store, NOTES_TABLE, (None, "a"))
    assert not store.has(NOTES_TABLE)


def test_run_over_many_sheets_prunes_unrelated_buckets(store):
    bucketed_table = Table("by_sheet", NOTES_TABLE.ddl, spread_by=(SHEET_BUCKET,))
    sheet_rows = [(n, "a") for n in range(10 * SHEET_ID_RANGE_SIZE)]
    with store.run() as run:
        run.load(bucketed_table, make_df(NOTES_TABLE, sheet_rows))
    append(store, bucketed_table, (1, "new"), (5 * SHEET_ID_RANGE_SIZE, "new"))
    polled_rows = (
        sheet_rows[: 3 * SHEET_ID_RANGE_SIZE] + sheet_rows[-SHEET_ID_RANGE_SIZE:]
    )
    with store.run(sheets_of=make_df(NOTES_TABLE, polled_rows)) as run:
        stored_df = run.stored(bucketed_table)
    assert sorted(rows(stored_df)) == sorted([*polled_rows, (1, "new")])
    folders = {Path(path).parents[1].name for path in stored_df.inputFiles()}
    assert folders == {
        bucketed_table.name,
        *[f"{SHEET_BUCKET}={n}" for n in (0, 1, 2, 9)],
    }
    assert "GreaterThanOrEqual(sheet_id" in get_executed_plan(stored_df)


def test_lookup_reads_only_requested_date_partitions(store):
    days = [TODAY - timedelta(days=offset) for offset in range(5)]
    facts = [
        (1, utc_timestamp("09:00"), sheet, day, "Avia", 1)
        for day in days
        for sheet in range(300)
    ]
    for _ in range(2):
        append(store, DAILY_HISTORY, *facts)
    compact(store)
    with store.run() as run:
        stored_df = run.stored(
            DAILY_HISTORY, like=make_df(DAILY_HISTORY, facts[:300] + facts[-300:])
        )
        assert (
            run.stored(DAILY_HISTORY, like=make_df(DAILY_HISTORY, [])).inputFiles()
            == []
        )
    assert to_multiset(stored_df, "rec_dt") == {(days[0],): 600, (days[-1],): 600}
    folders = {Path(path).parents[1].name for path in stored_df.inputFiles()}
    assert folders == {f"rec_dt={days[0]}", f"rec_dt={days[-1]}"}


def test_cleanup_bounds_file_count_and_preserves_files_from_other_jobs(
    spark, store, tmp_path
):
    append(store, NOTES_TABLE, (0, "from an earlier job"))
    existing_files = set((tmp_path / "store").rglob("*.*"))
    job_store = Store(spark, store.root, kept_versions=2)
    max_folders = 0
    for n in range(1, 30):
        append(job_store, NOTES_TABLE, (n, "a"))
        compact(job_store, [NOTES_TABLE], min_folders=3)
        max_folders = max(
            max_folders, len(list((tmp_path / "store").glob("notes/write=*")))
        )
    assert sorted(rows(store.read(NOTES_TABLE), "sheet_id")) == list(zip(range(30)))
    assert len(store.index().folders(NOTES_TABLE)) <= 4 and max_folders <= 12
    assert len(list((tmp_path / "store").glob("_index/*.json"))) == 4
    assert all(path.exists() for path in existing_files)


def test_compaction_preserves_rows_and_rewrites_only_new_files(store):
    for n in range(3):
        append(store, PARTITIONED_TABLE, (n, "a"), (n, "b"))
    original_rows = to_multiset(store.read(PARTITIONED_TABLE))
    compact(store, [PARTITIONED_TABLE])
    assert to_multiset(store.read(PARTITIONED_TABLE)) == original_rows
    compacted_files = set(store.read(PARTITIONED_TABLE).inputFiles())
    assert len(compacted_files) == 2

    append(store, PARTITIONED_TABLE, (3, "a"), (3, "b"))
    compact(store, [PARTITIONED_TABLE])
    assert compacted_files < set(store.read(PARTITIONED_TABLE).inputFiles())


def test_scratch_files_use_checkpoint_dir_and_run_scoped_files_are_deleted(
    spark, store
):
    retained_df = materialize(spark.range(3))
    with store.run() as run:
        run_scoped_df = run.materialize(spark.range(3))
    for df, should_exist in ((retained_df, True), (run_scoped_df, False)):
        path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert path.resolve().is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists() == should_exist


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_overridden_settings_are_restored(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with overridden(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["3", "true"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
