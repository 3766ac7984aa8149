"""Queries that parse raw payloads and grids into typed rows and report dropped data."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.daily import DailyPolls, inspect_polls, is_accepted
from tallywatch.operators.metrics import parse_metrics_rows
from tallywatch.plans.daily import quarantine_rejected
from tallywatch.plans.ingest import ingest
from tallywatch.reports import intake
from tallywatch.schemas import DAILY_GRID, FETCH_LOG, GRID_ROWS, HOME_GRID, PAYLOADS
from tallywatch.settings import DAILY_LAYOUT, DailyLayout, Measure, MetricsLayout
from tallywatch.sources.scratch import materialize
from tallywatch.sources.store import Store
from tallywatch.sources.tables import read_table

# Two extra columns that some home tabs have in addition to the six standard measures.
HOME_EXTRAS_LAYOUT = MetricsLayout(
    first_row=3,
    territory_position=2,
    measures=(
        Measure("new_cases", 5, ignore="+,"),
        Measure("death_percent", 10, ignore="%"),
    ),
)


def read_daily_polls(
    spark: SparkSession, data_dir: str, layout: DailyLayout = DAILY_LAYOUT
) -> DailyPolls:
    """Read and inspect the daily polls in ``data_dir``."""
    return DailyPolls.of(read_table(spark, data_dir, DAILY_GRID), layout)


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw payloads as numbered grid rows, partitioned by tab, and quarantine failures."""
    store = Store.scratch(spark)
    ingest(store, read_table(spark, data_dir, PAYLOADS))
    return store.read(GRID_ROWS)


def failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skipped payload with its failure reason and the last valid payload before it."""
    return intake.find_failed_fetches(read_table(spark, data_dir, PAYLOADS))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive failed fetches and flag those longer than the revision window."""
    return intake.find_outages(read_table(spark, data_dir, FETCH_LOG))


def validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily poll's header validation result. Rejected polls are quarantined."""
    grid = read_table(spark, data_dir, DAILY_GRID)
    polls = materialize(inspect_polls(grid))
    _quarantine(
        spark, DailyPolls.of(grid, polls=materialize(polls.where(~is_accepted())))
    )
    return intake.summarize_poll_validation(grid, polls)


def normalize_daily(
    spark: SparkSession, data_dir: str, layout: DailyLayout = DAILY_LAYOUT
) -> DataFrame:
    """Unpivot daily polls to one typed count per date and row. Rejected polls are quarantined."""
    polls = read_daily_polls(spark, data_dir, layout).condensed()
    _quarantine(spark, polls)
    return polls.facts()


def normalize_daily_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`normalize_daily`, also accepting polls whose date labels must be inferred."""
    return normalize_daily(spark, data_dir, DailyLayout(free_form_labels=True))


def guess_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely date for each header label that causes a poll to be rejected."""
    return intake.infer_label_dates(read_table(spark, data_dir, DAILY_GRID))


def normalize_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each home poll row into a territory and six typed measures."""
    return parse_metrics_rows(read_table(spark, data_dir, HOME_GRID))


def custom_layout(
    spark: SparkSession, data_dir: str, layout: MetricsLayout = HOME_EXTRAS_LAYOUT
) -> DataFrame:
    """Parse the home tab with a custom layout, by default for new cases and death percentage."""
    return parse_metrics_rows(read_table(spark, data_dir, HOME_GRID), layout)


def cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's daily cells that were valid numbers and those silently coerced to 0."""
    return intake.profile_cells(read_daily_polls(spark, data_dir))


def overflow_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets that exceed the monitor's date column limit, so their latest counts go unread."""
    return intake.find_ignored_dates(read_table(spark, data_dir, DAILY_GRID))


def unchanged_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged polls per sheet and tab to detect stale sheets or excessive polling."""
    return intake.count_unchanged_polls(
        {
            "daily": read_table(spark, data_dir, DAILY_GRID),
            "home": read_table(spark, data_dir, HOME_GRID),
        }
    )


def _quarantine(spark: SparkSession, polls: DailyPolls) -> None:
    with Store.scratch(spark).run() as run:
        quarantine_rejected(run, polls)
