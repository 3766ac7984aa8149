"""Parse raw JSON responses from the spreadsheet service into indexed grid rows or failure reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.evaluation import evaluate_once
from tallywatch.schemas import PAYLOAD_KEY

# Spark's JSON reader ignores everything after the first value. Each body is therefore wrapped as
# the middle element of a three-object array, so truncation or trailing text causes a parse error.
# The outer two objects hold the body's checksum, so a body cannot close the array and inject another.
_ENVELOPE = '{"replies":[{"seal":"%1$s"},%2$s,{"seal":"%1$s"}]}'
_ENVELOPE_SCHEMA = "replies array<struct<values: array<array<string>>, seal: string>>, unreadable string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_replies(payloads: DataFrame) -> DataFrame:
    """Parse each payload, adding either its grid as ``values`` or a failure ``reason``.

    The reasons are ``no_body``, ``malformed``, ``error_reply`` (with the service's
    ``error_code``), ``no_values`` and ``empty_grid``. Invalid bodies never raise an exception.
    """
    envelope_json = F.format_string(_ENVELOPE, "seal", "body")
    envelope = F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON)
    parsed = (
        payloads.withColumn("seal", F.sha2("body", 256))
        .withColumn("envelope", evaluate_once(envelope))
        .select("*", "envelope.*")
    )
    header, response, trailer = (F.get("replies", idx) for idx in range(3))
    checksums_match = (header["seal"] == F.col("seal")) & (
        trailer["seal"] == F.col("seal")
    )
    is_well_formed = (
        checksums_match & F.col("unreadable").isNull() & (F.array_size("replies") == 3)
    )
    is_error = _parse_error("string").isNotNull()
    reason = (
        F.when(F.coalesce("body", F.lit("")) == "", "no_body")
        .when(
            ~F.coalesce(is_well_formed, F.lit(False)) | response.isNull(), "malformed"
        )
        .when(response["values"].isNull() & is_error, "error_reply")
        .when(response["values"].isNull(), "no_values")
        .when(F.array_size(response["values"]) == 0, "empty_grid")
    )
    return parsed.withColumn("reason", reason).select(
        *payloads.columns,
        "reason",
        F.when(F.col("reason") == "error_reply", _parse_error("int")["code"]).alias(
            "error_code"
        ),
        F.when(F.col("reason").isNull(), response["values"]).alias("values"),
    )


def explode_grid_rows(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per sheet row, with a zero-based index."""
    return responses.select(
        *PAYLOAD_KEY, F.posexplode("values").alias("row_idx", "cells")
    )


def build_receipts(responses: DataFrame) -> DataFrame:
    """Return one row per response with its acceptance status and its row and cell counts."""
    n_cells = F.aggregate(
        F.array_compact("values"),
        F.lit(0).cast("bigint"),
        lambda acc, row: acc + F.array_size(row),
    )
    return responses.select(
        *PAYLOAD_KEY,
        F.col("reason").isNull().alias("accepted"),
        F.coalesce(F.array_size("values"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(n_cells, F.lit(0)).alias("n_cells"),
    )


def _parse_error(code_type: str) -> Column:
    """Parse the body's ``error`` field if it is an object. Any code can be parsed as a string."""
    return F.from_json("body", f"error struct<code: {code_type}>")["error"]
