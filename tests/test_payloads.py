from pathlib import Path

from tallywatch.plans.ingest import ingest, scan_landing
from tallywatch.schemas import CORRUPT_LANDINGS, FAILED_PAYLOADS, GRID_ROWS, PAYLOADS
from tallywatch.sources.landing import write_landing
from tallywatch.sources.payloads import parse_replies
from tallywatch.sources.tables import read_table
from tests.helpers import assert_matches_sql, utc_timestamp, make_df, rows

VALID_BODY = (
    '{\n "values": [["\\u00e9 ", null], []],\n "error": 1, "range": {"a": [1]}\n}\n'
)

# Expected reject reason for each response body. All but the first are deliberately invalid.
REJECT_REASON_BY_BODY = {
    VALID_BODY: None,
    None: "no_body",
    "": "no_body",
    " ": "malformed",
    "null": "malformed",
    '{"values": [["a"]]': "malformed",
    '{"values": [["a"]]}}': "malformed",
    '{"values": [["a"]]} x': "malformed",
    '{"values": [["a"]]},{}': "malformed",
    '[{"values": [["a"]]}]': "malformed",
    "{'values': [['a']]}": "malformed",
    '{"n": NaN, "values": [["a"]]}': "malformed",
    '{"values": [["a", oops]]}': "malformed",
    '{"values":[["a"]]}],"x":[1': "malformed",
    '{"values":[["a"]]}],"complete":true} junk': "malformed",
    '{}],"replies":[{},{"values":[["a"]]}': "malformed",
    '{"values":[["a"]]},{}]} junk': "malformed",
    '{"error":{"code":429,"m":1,"m":2}}': "error_reply",
    '{"error": {"code": {"a": 1, "a": 2}}}': "error_reply",
    '{"error": []}': "no_values",
    '{"error": {}}': "error_reply",
    '{"error": "{}"}': "no_values",
    '{"Values": [["a"]]}': "no_values",
    '{"values": [], "error": {}}': "empty_grid",
}


def make_payloads_df(bodies, tab="daily"):
    return make_df(
        PAYLOADS,
        [(n, tab, utc_timestamp("12:00"), body) for n, body in enumerate(bodies)],
    )


def test_accepts_only_single_complete_json_object_with_rows():
    responses_df = parse_replies(make_payloads_df(REJECT_REASON_BY_BODY))
    assert dict(rows(responses_df, "body", "reason")) == REJECT_REASON_BY_BODY
    assert rows(responses_df.dropna(subset="values"), "values") == [
        ((["é ", None], []),)
    ]


def test_duplicate_keys_in_error_object_do_not_affect_values_or_error_code():
    bodies = [
        '{"values":[["%s"]],"error":{"a":1,"a":2}}',
        '{"error":{"code":429,"m":1,"m":2}}',
    ]
    responses = rows(
        parse_replies(make_payloads_df(bodies)), "reason", "error_code", "values"
    )
    assert responses == [(None, None, (["%s"],)), ("error_reply", 429, None)]


def test_ingest_partitions_by_tab_and_deduplicates_payloads(store):
    payloads_df = make_payloads_df([VALID_BODY, "<html>"]).union(
        make_payloads_df([VALID_BODY], "home")
    )
    ingest(store, payloads_df.union(payloads_df))
    committed_index = store.index()
    ingest(store, payloads_df)

    assert store.index() == committed_index
    assert store.read(GRID_ROWS).count() == 4
    assert {
        Path(folder).parent.name for folder in committed_index.folders(GRID_ROWS)
    } == {
        "tab=daily",
        "tab=home",
    }
    assert rows(store.read(FAILED_PAYLOADS), "reason", "body") == [
        ("malformed", "<html>")
    ]


def test_scan_landing_matches_reference_sql(spark, store, messy_dir, tmp_path):
    write_landing(read_table(spark, messy_dir, PAYLOADS), str(tmp_path / "landing"))
    assert_matches_sql(
        scan_landing(store, str(tmp_path / "landing")), "ingest_payloads", messy_dir
    )


def test_corrupt_landing_records_are_reported_with_file_name(store, tmp_path):
    landing_dir = tmp_path / "landing"
    # Simulate a truncated response and a partially written file.
    write_landing(make_payloads_df([VALID_BODY, '{"values": [["cut']), str(landing_dir))
    (landing_dir / "tab=daily" / "torn.json").write_text(
        '{"sheet_id": 5, "poll_mi\n{"body": "{}"}\n'
    )

    assert scan_landing(store, str(landing_dir)).count() == 2
    corrupt_records = rows(store.read(CORRUPT_LANDINGS), "reason", "file_name")
    assert sorted(
        (reason, name.endswith("/torn.json")) for reason, name in corrupt_records
    ) == [
        ("malformed", False),
        ("unreadable_line", True),
        ("unreadable_line", True),
    ]


def test_missing_or_empty_landing_dir_returns_no_rows(store, tmp_path):
    assert scan_landing(store, str(tmp_path / "landing")).isEmpty()
    (tmp_path / "landing" / "tab=home").mkdir(parents=True)
    assert scan_landing(store, str(tmp_path / "landing")).isEmpty()
