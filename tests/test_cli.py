import json

import pytest

from tallywatch import schemas
from tallywatch.cli import build_parser, main
from tallywatch.sources.landing import write_landing
from tests.helpers import (
    utc_timestamp,
    to_multiset,
    make_daily_poll,
    make_df,
    rows,
    write_tables,
)


@pytest.fixture
def input_dir(tmp_path):
    polls = [
        *make_daily_poll(utc_timestamp("09:00"), ["Mar 17"], ["Chile", "1"]),
        *make_daily_poll(utc_timestamp("11:00"), ["3/17/24"], ["Chile", "4"]),
    ]
    return write_tables(
        tmp_path / "input", {schemas.DAILY_GRID: polls, schemas.HOME_GRID: []}
    )


@pytest.mark.parametrize("command", [["monitor"], ["watch", "--once"]])
def test_rule_options_are_passed_to_monitor(store, input_dir, command):
    options = ["--free-form-labels", "--window-minutes", "180"]
    main([*command, "--input", input_dir, "--store", store.root, *options])
    assert to_multiset(store.read(schemas.OUTBOX), "status") == {
        ("First case reported in 🇨🇱 #chile.",): 2,
        ("First 4 cases reported in 🇨🇱 #chile.",): 2,
    }


@pytest.mark.parametrize(
    "command", [["monitor"], ["watch", "--once", "--files-per-batch", "1"]]
)
def test_end_to_end_from_landing_json_to_dispatch(store, tmp_path, command):
    cells = [
        row[3]
        for row in make_daily_poll(utc_timestamp("09:00"), ["3/17/24"], ["Chile", "1"])
    ]
    payload_row = (1, "daily", utc_timestamp("09:00"), json.dumps({"values": cells}))
    landing_dir = str(tmp_path / "landing")
    write_landing(make_df(schemas.PAYLOADS, [payload_row]), landing_dir)
    main(
        [
            *command,
            "--input",
            str(tmp_path),
            "--store",
            store.root,
            "--from-landing",
            landing_dir,
        ]
    )
    assert to_multiset(store.read(schemas.OUTBOX), "status") == {
        ("First case reported in 🇨🇱 #chile.",): 2
    }
    main(
        [
            "dispatch",
            "--store",
            store.root,
            "--chat",
            "tallywatch.plans.dispatch:rehearse_chat",
        ]
    )
    assert rows(store.read(schemas.DISPATCH_LOG), "channel", "outcome") == [
        ("chat", "dry_run")
    ]


def test_grid_input_rejects_files_per_batch_to_avoid_splitting_polls(store, input_dir):
    with pytest.raises(SystemExit, match="replies only"):
        main(
            [
                "watch",
                "--input",
                input_dir,
                "--store",
                store.root,
                "--files-per-batch",
                "1",
            ]
        )


def test_query_filters_by_territory(spark, messy, messy_dir, tmp_path):
    output_dir = str(tmp_path / "timeline")
    main(
        [
            "query",
            "territory_timeline",
            "--input",
            messy_dir,
            "--output",
            output_dir,
            "--territory=0",
        ]
    )
    tables = (schemas.DAILY_HISTORY, schemas.LEDGER, schemas.DAILY_SNAPSHOT)
    expected_count = sum(row[-2] == "0" for table in tables for row in messy[table])
    assert spark.read.parquet(output_dir).count() == expected_count > 0


def test_end_to_end_from_empty_store_to_report(spark, store, input_dir, tmp_path):
    export_dir = str(tmp_path / "exported")
    report_dir = str(tmp_path / "report")
    for command in ("bootstrap", "resume", "monitor"):
        main([command, "--input", input_dir, "--store", store.root])
    for command in ("archive", "compact"):
        main([command, "--store", store.root])
    main(["export", "--store", store.root, "--output", export_dir])
    main(["query", "territory_totals", "--input", export_dir, "--output", report_dir])
    assert rows(spark.read.parquet(report_dir), "rec_territory", "total") == [
        ("Chile", 4)
    ]


def test_watch_interval_defaults_to_one_minute():
    assert (
        build_parser().parse_args(["watch", "--input", "in", "--store", "out"]).interval
        == 60
    )
