"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

# Counts are part of deduplication keys, so they are exact rather than floating point.
DECIMAL_TYPE = "decimal(38,6)"

MEASURES = ("cases", "deaths", "recovered", "severe", "tested", "active")

SHEET_KEY = ("sheet_id",)
POLL_KEY = ("sheet_id", "poll_ts")
GRID_ROW_KEY = (*POLL_KEY, "row_idx")
PAYLOAD_KEY = ("sheet_id", "tab", "poll_ts")
SERIES_KEY = ("sheet_id", "rec_territory")
CELL_KEY = ("sheet_id", "rec_dt", "rec_territory")
DAILY_HISTORY_KEY = (*CELL_KEY, "rec_value")
HOME_HISTORY_KEY = (*SERIES_KEY, *MEASURES)
RECORDED_POLL_KEY = ("sheet_id", "ts")

# Partition column derived from the sheet ID rather than stored in the rows.
SHEET_BUCKET = "sheet_bucket"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and partition columns.

    ``spread_by`` lists extra partition columns applied only when the table is loaded or merged, so
    that small batches don't write many small files.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


_POLL_DDL = "sheet_id bigint NOT NULL, poll_ts timestamp NOT NULL"
_PAYLOAD_DDL = (
    "sheet_id bigint NOT NULL, tab string NOT NULL, poll_ts timestamp NOT NULL"
)
_RECORD_METADATA_DDL = (
    "id bigint NOT NULL, ts timestamp NOT NULL, sheet_id bigint NOT NULL"
)
_ROW_DDL = "row_idx int NOT NULL, cells array<string>"
_CELL_DDL = "rec_dt date NOT NULL, rec_territory string NOT NULL"
_FACT_DDL = f"{_CELL_DDL}, rec_value {DECIMAL_TYPE}"
_METRICS_DDL = "rec_territory string NOT NULL, " + ", ".join(
    f"{measure} {DECIMAL_TYPE} NOT NULL" for measure in MEASURES
)

# Input tables.

SHEETS = Table(
    "sheets",
    "sheet_id bigint NOT NULL, title string, post_chat string, post_social string, "
    "status_header string, status_footer string, trim_tag string, media_path string",
)
COUNTRY_ALIASES = Table(
    "country_aliases",
    "name_key string NOT NULL, iso2 string NOT NULL, country_name string NOT NULL",
)
PAYLOADS = Table("payloads", f"{_PAYLOAD_DDL}, body string")
DAILY_GRID = Table(
    "daily_grid", f"{_POLL_DDL}, {_ROW_DDL}, landed_ts timestamp NOT NULL"
)
HOME_GRID = Table("home_grid", DAILY_GRID.ddl)
FREE_FORM_GRID = Table("free_form_grid", DAILY_GRID.ddl)
FETCH_LOG = Table(
    "fetch_log",
    f"fetch_id bigint NOT NULL, {_PAYLOAD_DDL}, outcome string NOT NULL, "
    "http_status int, duration_ms int",
)
SEND_LOG = Table(
    "send_log",
    "send_id bigint NOT NULL, post_id bigint NOT NULL, channel string NOT NULL, "
    "sent_ts timestamp NOT NULL, outcome string NOT NULL, error_text string",
)

# State tables, persisted between polls.

DAILY_SNAPSHOT = Table("latest_daily_data", f"{_POLL_DDL}, {_FACT_DDL}")
DAILY_HISTORY = Table(
    "raw_daily_data", f"{_RECORD_METADATA_DDL}, {_FACT_DDL}", spread_by=("rec_dt",)
)
LEDGER = Table(
    "post_daily_data", f"{_RECORD_METADATA_DDL}, {_FACT_DDL}", spread_by=("rec_dt",)
)
HOME_SNAPSHOT = Table("latest_home_data", f"{_POLL_DDL}, {_METRICS_DDL}")
HOME_HISTORY = Table(
    "raw_home_data",
    f"{_RECORD_METADATA_DDL}, {_METRICS_DDL}",
    spread_by=(SHEET_BUCKET,),
)

STATE_TABLES = (DAILY_SNAPSHOT, DAILY_HISTORY, LEDGER, HOME_SNAPSHOT, HOME_HISTORY)

# Polls that replaced a snapshot. An empty poll clears its sheet's rows and is recorded only here.
# in_history indicates that the poll's values were also written to the history.
DAILY_SNAPSHOT_POLLS = Table("latest_daily_polls", f"{_POLL_DDL}, in_history boolean")
HOME_SNAPSHOT_POLLS = Table("latest_home_polls", DAILY_SNAPSHOT_POLLS.ddl)

# Output and quarantine tables.

OUTBOX = Table(
    "outbox",
    f"post_id bigint NOT NULL, {_POLL_DDL}, day date NOT NULL, territory string NOT NULL, "
    "channel string NOT NULL, enabled boolean NOT NULL, status string, media string, "
    "payload string",
    partition_by=("channel",),
)
DISPATCH_LOG = Table(
    "dispatch_log",
    f"post_id bigint NOT NULL, {_POLL_DDL}, day date NOT NULL, territory string NOT NULL, "
    "channel string NOT NULL, status string, outcome string NOT NULL, receipt string, error string",
)
JOURNAL = Table(
    "journal",
    f"{_PAYLOAD_DDL}, outcome string NOT NULL, reason string, n_changes bigint NOT NULL, "
    "n_messages bigint NOT NULL",
)
WITHHELD_CHANGES = Table(
    "withheld_changes",
    f"post_id bigint NOT NULL, {_POLL_DDL}, {_FACT_DDL}, n_changes bigint NOT NULL",
)
REJECTED_ROWS = Table(
    "rejected_rows",
    f"{_POLL_DDL}, {_ROW_DDL}, reason string NOT NULL, bad_position int, bad_label string",
)
GRID_ROWS = Table("grid_rows", f"{_PAYLOAD_DDL}, {_ROW_DDL}", partition_by=("tab",))
FAILED_PAYLOADS = Table(
    "failed_payloads",
    f"{_PAYLOAD_DDL}, reason string NOT NULL, error_code int, body string",
)
PAYLOAD_RECEIPTS = Table(
    "payload_receipts",
    f"{_PAYLOAD_DDL}, accepted boolean NOT NULL, n_rows bigint NOT NULL, n_cells bigint NOT NULL",
)
CORRUPT_LANDINGS = Table(
    "corrupt_landings",
    "file_name string NOT NULL, sheet_id bigint, tab string, poll_ts timestamp, "
    "reason string NOT NULL, body string",
)
LEDGER_ARCHIVE = Table("post_daily_archive", LEDGER.ddl, partition_by=("rec_dt",))
HISTORY_SUMMARY = Table(
    "history_summary",
    "n_blocks bigint NOT NULL, block bigint NOT NULL, n_tuples bigint NOT NULL, bits binary",
)

# Tables maintained by the single-purpose streaming jobs.

POLL_ROUTES = Table(
    "poll_routes", f"{_POLL_DDL}, route string NOT NULL, n_posts bigint NOT NULL"
)
HOME_LINES = Table(
    "home_lines",
    f"sheet_id bigint NOT NULL, row_idx int NOT NULL, poll_ts timestamp NOT NULL, {_METRICS_DDL}",
)
HOME_LINES_POLLS = Table("home_lines_polls", DAILY_SNAPSHOT_POLLS.ddl)
OPEN_MARKS = Table(
    "open_marks",
    f"sheet_id bigint NOT NULL, {_CELL_DDL}, posted_value {DECIMAL_TYPE}, posted_ts timestamp",
)
OPEN_MARKS_POLLS = Table("open_marks_polls", _POLL_DDL)
POST_THREADS = Table(
    "post_threads",
    f"sheet_id bigint NOT NULL, {_CELL_DDL}, first_ts timestamp NOT NULL, last_ts timestamp NOT NULL, "
    f"n_posts bigint NOT NULL, max_value {DECIMAL_TYPE}, batch_id bigint NOT NULL",
)
FETCH_HEALTH = Table(
    "fetch_health",
    "tab string NOT NULL, hour_start timestamp NOT NULL, n_fetches bigint, n_failed bigint, "
    "n_timeouts bigint, n_throttled bigint, mean_ok_ms double",
)

STORED_TABLES = (
    *STATE_TABLES,
    DAILY_SNAPSHOT_POLLS,
    HOME_SNAPSHOT_POLLS,
    OUTBOX,
    DISPATCH_LOG,
    JOURNAL,
    WITHHELD_CHANGES,
    REJECTED_ROWS,
    GRID_ROWS,
    FAILED_PAYLOADS,
    PAYLOAD_RECEIPTS,
    CORRUPT_LANDINGS,
    LEDGER_ARCHIVE,
    HISTORY_SUMMARY,
    POLL_ROUTES,
    HOME_LINES,
    HOME_LINES_POLLS,
    OPEN_MARKS,
    OPEN_MARKS_POLLS,
    POST_THREADS,
    FETCH_HEALTH,
)
