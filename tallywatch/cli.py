"""Watch spreadsheets of case counts and turn their changes into messages."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tallywatch.operators.messages import CHANNEL_SWITCHES
from tallywatch.plans import dispatch as dispatching
from tallywatch.plans import exports, startup, upkeep
from tallywatch.plans.journal import log_warnings
from tallywatch.plans.monitor import Monitor
from tallywatch.queries.catalog import all_queries
from tallywatch.schemas import DAILY_GRID, HOME_GRID, PAYLOADS, STORED_TABLES
from tallywatch.session import build_session
from tallywatch.settings import DEFAULTS, DailyLayout, MonitorSettings, Wording
from tallywatch.sources.landing import read_landing, stream_landing
from tallywatch.sources.store import RETAINED_VERSIONS, Store
from tallywatch.sources.tables import read_table, read_tables, stream_table
from tallywatch.streaming.monitor import (
    start_landing_monitor,
    start_monitor,
    start_payload_monitor,
)
from tallywatch.streaming.runner import CATCH_UP, POLLING_INTERVAL


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the polls in the input to the store, and write their messages to its outbox."""
    watcher = Monitor.start(Store(spark, args.store), args.input, _build_settings(args))
    before = watcher.store.index()
    if args.from_landing:
        watcher.apply_landed(read_landing(spark, args.from_landing))
    elif args.from_payloads:
        watcher.apply_payloads(read_table(spark, args.input, PAYLOADS))
    else:
        daily_grid = replace(DAILY_GRID, name=args.daily_table)
        watcher.apply_grids(*read_tables(spark, args.input, daily_grid, HOME_GRID))
    log_warnings(watcher.store, before)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the monitor continuously on the polls that land in the input or a landing area."""
    interval = CATCH_UP if args.once else timedelta(seconds=args.interval)
    common = (
        Store(spark, args.store, args.kept_versions),
        args.input,
        _build_settings(args),
        interval,
    )
    if args.from_landing:
        lines = stream_landing(spark, args.from_landing, args.files_per_batch)
        stream = start_landing_monitor(lines, *common)
    elif args.from_payloads:
        payloads = stream_table(spark, args.input, PAYLOADS, args.files_per_batch)
        stream = start_payload_monitor(payloads, *common)
    elif args.files_per_batch:
        raise SystemExit(
            "--files-per-batch is for replies only: it could cut a grid's poll in two"
        )
    else:
        stream = start_monitor(*common)
    stream.awaitTermination()


def dispatch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hand the outbox's new messages to the senders named, and log what became of each."""
    named = {channel: getattr(args, channel) for channel in CHANNEL_SWITCHES}
    senders = {channel: resolve_name(name) for channel, name in named.items() if name}
    if not senders:
        raise SystemExit("name the sender of at least one channel")
    dispatching.dispatch(Store(spark, args.store), senders)


def bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's missing tables, with checked copies of the state tables in the input."""
    startup.load_tables(Store(spark, args.store), startup.read_state(spark, args.input))


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Announce and record the polls of a monitor that stopped just after writing its snapshot."""
    watcher = Monitor.start(Store(spark, args.store), args.input, _build_settings(args))
    watcher.announce_snapshot()
    upkeep.recover_interrupted_polls(watcher.store, watcher.settings.revision_window)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the posts whose date can no longer alert out of the ledger."""
    upkeep.archive_old_posts(Store(spark, args.store))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the store's small files, and print the folders that it no longer uses."""
    store = Store(spark, args.store)
    upkeep.compact(store, fully=args.fully)
    for table in STORED_TABLES:
        for folder in store.unused_folders(table):
            print(folder)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the store's state tables as plain Parquet, in the form that queries take as input."""
    exports.export_tables(Store(spark, args.store), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over the input, and show its first rows or write all as Parquet."""
    run = all_queries()[args.name]
    if args.territory is None:
        result = run(spark, args.input)
    elif "territory" in inspect.signature(run).parameters:
        result = run(spark, args.input, territory=args.territory)
    else:
        raise SystemExit(f"{args.name} takes no territory")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywatch", description=__doc__)
    parser.add_argument("--log-level", default="INFO", help="of the jobs' own messages")
    commands = parser.add_subparsers(required=True, metavar="command")
    folders = {
        "input": "folder of input tables, each named <table>.parquet",
        "store": "folder of the monitor's own tables",
        "output": "folder to write to",
    }

    def add(
        run: Callable, *required_folders: str, **options
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__, help=about, description=about, **options
        )
        command.set_defaults(run=run)
        for folder in required_folders:
            command.add_argument(f"--{folder}", required=True, help=folders[folder])
        return command

    batch, stream, restart = (
        add(run, "input", "store") for run in (monitor, watch, resume)
    )
    for command in (batch, stream, restart):
        _add_monitor_options(command)
    for command in (batch, stream):
        source = command.add_mutually_exclusive_group()
        source.add_argument(
            "--from-landing", metavar="FOLDER", help="read replies from JSON files"
        )
        source.add_argument(
            "--from-payloads", action="store_true", help="read replies, not grids"
        )
    batch.add_argument(
        "--daily-table",
        default=DAILY_GRID.name,
        help="the daily grid (default: %(default)s)",
    )
    stream.add_argument(
        "--interval",
        type=float,
        default=POLLING_INTERVAL.total_seconds(),
        help="seconds between looks for new polls (default: %(default)g)",
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    stream.add_argument(
        "--files-per-batch", type=int, help="most files of replies in one batch"
    )
    stream.add_argument(
        "--kept-versions",
        type=int,
        default=RETAINED_VERSIONS,
        help="superseded states of the store to keep for its readers (default: %(default)s)",
    )

    sending = add(dispatch, "store")
    for channel in CHANNEL_SWITCHES:
        sending.add_argument(
            f"--{channel}", metavar="MODULE:FUNCTION", help="its sender"
        )
    add(bootstrap, "input", "store")
    add(archive, "store")
    merging = add(compact, "store")
    merging.add_argument("--fully", action="store_true", help="rewrite old files too")
    add(export, "store", "output")

    queries = all_queries()
    listing = [
        f"  {name:<30}{run.__doc__.splitlines()[0]}" for name, run in queries.items()
    ]
    ready_made = add(
        query,
        "input",
        epilog="\n".join(["queries:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    ready_made.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    ready_made.add_argument("--output", help=folders["output"])
    ready_made.add_argument("--territory", help="for the queries that look at one")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallywatch").setLevel(args.log_level.upper())
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _add_monitor_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--window-minutes",
        type=float,
        default=DEFAULTS.revision_window / timedelta(minutes=1),
        help="how long after a post a rise still alerts (default: %(default)g)",
    )
    command.add_argument(
        "--max-changes",
        type=int,
        default=DEFAULTS.max_changes,
        help="a poll with more changes is withheld (default: %(default)s)",
    )
    command.add_argument(
        "--max-dates",
        type=int,
        default=DEFAULTS.daily_layout.max_dates,
        help="date columns to read from the daily tab (default: %(default)s)",
    )
    command.add_argument(
        "--free-form-labels",
        action="store_true",
        help="also accept labels such as 'Mar 3'",
    )
    command.add_argument(
        "--flags-inside-names",
        action="store_true",
        help="also flag names that contain a country",
    )


def _build_settings(args: argparse.Namespace) -> MonitorSettings:
    return MonitorSettings(
        daily_layout=DailyLayout(
            max_dates=args.max_dates, free_form_labels=args.free_form_labels
        ),
        revision_window=timedelta(minutes=args.window_minutes),
        max_changes=args.max_changes,
        wording=Wording(flags_inside_names=args.flags_inside_names),
    )
