"""Ingest raw responses: parse valid ones into grid rows and quarantine failed fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import (
    CORRUPT_LANDINGS,
    FAILED_PAYLOADS,
    GRID_ROWS,
    PAYLOAD_KEY,
    PAYLOAD_RECEIPTS,
    PAYLOADS,
)
from tallywatch.session import run_concurrently
from tallywatch.sources.landing import read_landing
from tallywatch.sources.payloads import explode_grid_rows, parse_replies, build_receipts
from tallywatch.sources.scratch import materialize
from tallywatch.sources.store import Run, Store

UNREADABLE_LINE = "unreadable_line"


def ingest_new_payloads(run: Run, payloads: DataFrame) -> DataFrame:
    """Store payloads that have no receipt yet and return them parsed, for use within the run."""
    new_payloads = run.unseen(
        PAYLOAD_RECEIPTS, payloads.select(*PAYLOADS.columns), PAYLOAD_KEY
    ).distinct()
    is_failed = F.col("reason").isNotNull()
    parsed = parse_replies(new_payloads).withColumn(
        "body", F.when(is_failed, F.col("body"))
    )
    responses = run.materialize(parsed)
    run.append(FAILED_PAYLOADS, responses.where(is_failed))
    run_concurrently(
        run.spark,
        lambda: run.append(GRID_ROWS, explode_grid_rows(responses)),
        lambda: run.append(PAYLOAD_RECEIPTS, build_receipts(responses)),
    )
    return responses


def ingest_landed_lines(run: Run, lines: DataFrame) -> DataFrame:
    """Ingest the lines of complete landing files with :func:`ingest_new_payloads`.

    Corrupt lines are recorded with their source file name.
    """
    valid_lines = lines.where("intact")
    responses = ingest_new_payloads(run, valid_lines)
    failed = valid_lines.join(
        responses.select(*PAYLOAD_KEY, "reason").dropna(), list(PAYLOAD_KEY)
    )
    unreadable = lines.where("NOT intact").withColumn("reason", F.lit(UNREADABLE_LINE))
    run.append_unseen(
        CORRUPT_LANDINGS, failed.unionByName(unreadable).distinct(), ["file_name"]
    )
    return responses


def ingest(store: Store, payloads: DataFrame) -> None:
    """Ingest each payload exactly once into a store's grid rows or failed payloads table."""
    with store.run(sheets_of=payloads) as run:
        ingest_new_payloads(run, payloads)


def scan_landing(store: Store, landing_dir: str) -> DataFrame:
    """Return the grid rows for all payloads in a landing directory, deduplicated by payload key.

    Overwrites the corrupt landings table with the failed or unreadable lines and their file names.
    """
    landed = parse_replies(read_landing(store.spark, landing_dir))
    reason = F.when(F.col("intact"), F.col("reason")).otherwise(UNREADABLE_LINE)
    failed_body = F.when(reason.isNotNull(), F.col("body"))
    landed = materialize(landed.withColumns({"reason": reason, "body": failed_body}))
    with store.run() as run:
        run.replace(
            CORRUPT_LANDINGS, landed.where(F.col("reason").isNotNull()).distinct()
        )
    return explode_grid_rows(
        landed.where(F.col("reason").isNull()).dropDuplicates(list(PAYLOAD_KEY))
    )
