"""Read WARC files in byte-range splits so that many tasks can process one large file in parallel."""

import io
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.llm.rows import with_lookup_column
from tallywatch.llm.tasks import SLICE_BYTES, prepare_workers
from tallywatch.llm.warc.members import Member, read_members_in_range

RECORD_SCHEMA = (
    "path string, offset bigint, length bigint, damaged boolean, record_type string, "
    "record_id string, refers_to string, url string, headers map<string,string>, "
    "http_head string, payload binary"
)

BUFFER_BYTES = 1 << 20


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Each task scans splits of ``split_bytes`` (default: Spark's file split size) for gzip members
    that decode as records, and emits those that start in the split. The result does not depend on
    the split size. ``headers`` has lowercase keys. HTTP messages are split into ``http_head`` and
    an undecoded ``payload``; for other records, the entire block is the payload.

    Corrupt or truncated regions produce a ``damaged`` row containing only their location, and
    reading resumes after them. Empty files and directories produce no rows. Tasks open files with
    PyArrow, so the files must be on a shared mount, HDFS, S3, GCS or Azure.
    """
    prepare_workers(spark)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).where("length > 0")
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.select("_metadata.file_path", "length", F.explode(split_offsets))
    n_bytes = archives.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        n_bytes // max(split_bytes, BUFFER_BYTES), spark.sparkContext.defaultParallelism
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, file_size, start in zip(*batch.to_pydict().values()):
                file_system, file_path = FileSystem.from_uri(uri)
                with io.BufferedReader(
                    file_system.open_input_file(file_path), BUFFER_BYTES
                ) as file:
                    members = read_members_in_range(
                        file, file_size, start, min(start + split_bytes, file_size)
                    )
                    for member_batch in _batch_members(members):
                        yield pa.RecordBatch.from_pylist(
                            [_member_to_row(uri, member) for member in member_batch],
                            schema,
                        )

    return splits.repartition(n_tasks).mapInArrow(read_splits, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the response each revisit refers to.

    The struct is null for non-revisit records and when the response is missing. ``records`` is
    scanned several times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(F.first(F.struct(*columns)).alias("original"))
    )
    resolved = with_lookup_column(
        records.where(is_revisit), F.col("refers_to"), responses, "original"
    )
    non_revisits = records.where(~is_revisit).drop("original")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def _batch_members(members: Iterable[Member]) -> Iterator[list[Member]]:
    batch, n_bytes = [], 0
    for member in members:
        batch.append(member)
        n_bytes += len(member.block) + member.end - member.offset
        if n_bytes >= SLICE_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _member_to_row(uri: str, member: Member) -> dict:
    location = {
        "path": uri,
        "offset": member.offset,
        "length": member.end - member.offset,
    }
    headers = member.headers
    http_head = None
    payload = member.block
    if headers is None:
        return location | {"damaged": True}
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", member.block, maxsplit=1)
        http_head = head.decode("latin-1")
        payload = b"".join(body)
    return location | {
        "damaged": False,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "http_head": http_head,
        "payload": payload,
    }
