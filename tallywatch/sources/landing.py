"""Landing zone for raw API responses: JSON Lines files partitioned by ``tab=<name>``.

Each line is ``{"sheet_id": 7, "poll_micros": 1709251200000000, "body": "..."}``. The response is
stored as a string, so truncated or multiline bodies stay on one line and large files are splittable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.schemas import Table
from tallywatch.sources import files
from tallywatch.sources.tables import empty_table

_LINE_SCHEMA = (
    "sheet_id bigint, poll_micros bigint, body string, damaged string, tab string"
)
# By default, the JSON parser rejects strings longer than 20 million characters.
_LINE_OPTIONS = {"columnNameOfCorruptRecord": "damaged", "maxStringLen": 2**31 - 1}
_LANDED = Table(
    "landed",
    "sheet_id bigint, tab string, poll_ts timestamp, body string, file_name string, intact boolean",
)


def write_landing(payloads: DataFrame, landing_dir: str) -> None:
    """Append payloads to the landing zone. Null bodies are written as empty strings."""
    body = F.coalesce("body", F.lit("")).alias("body")
    lines = payloads.select(
        "tab", "sheet_id", F.unix_micros("poll_ts").alias("poll_micros"), body
    )
    lines.write.partitionBy("tab").json(landing_dir, mode="append")


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line as a payload with its ``file_name``. Return no rows if there are no files.

    ``intact`` is false for corrupt lines and lines missing a sheet ID or poll timestamp. If a line
    is not valid JSON, ``body`` holds the raw line.
    """
    if files.last_glob_match(spark, f"{landing_dir}/tab=*/[!_.]*") is None:
        return empty_table(spark, _LANDED)
    return _to_payloads(
        spark.read.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS).json(landing_dir)
    )


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as :func:`read_landing`, reading each file once, oldest first.

    Files must appear atomically: write each under a dot-prefixed name, then rename it.
    """
    files.make_folder(spark, landing_dir)
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_payloads(reader.json(landing_dir))


def _to_payloads(lines: DataFrame) -> DataFrame:
    has_poll_key = F.col("sheet_id").isNotNull() & F.col("poll_micros").isNotNull()
    return lines.select(
        "sheet_id",
        F.coalesce("tab", F.lit("")).alias("tab"),
        F.timestamp_micros("poll_micros").alias("poll_ts"),
        F.coalesce("damaged", "body").alias("body"),
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("damaged").isNull() & has_poll_key).alias("intact"),
    )
