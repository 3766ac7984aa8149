"""Write pages to WARC files, deduplicating large payloads with revisit records."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.rows import broadcast_if_small, with_lookup_column, empty_if_null
from tallywatch.llm.tasks import prepare_workers, slice_batches
from tallywatch.llm.warc.members import BLANK_LINE, GZIP_WBITS
from tallywatch.sources import files
from tallywatch.sources.scratch import materialized

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)

# WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    captured_at: datetime = UNKNOWN_TIME,
    compression_level: int = 6,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory; return the count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ID is written as a response and the rest as revisits of it. Smaller payloads and duplicates of a
    response row are always written as responses. Text is encoded as UTF-8, and null becomes an
    empty payload. The ID is written to the ``PAGE_ID_FIELD`` header; a null ID is omitted and sorts
    lowest. A null URL becomes ``UNKNOWN_URL``, and spaces and control characters in URLs are
    percent-encoded. Other columns are ignored. Empty input produces an empty directory.

    Each task writes to a hidden temporary file and then renames it, so a retried task overwrites
    its previous attempt.
    """
    spark = pages.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    prepare_workers(spark)
    files.make_folder(spark, output_dir)
    uri = quote(files.qualify_path(spark, output_dir), safe=":/@")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        file_system, dir_path = FileSystem.from_uri(uri)
        temp_path = f"{dir_path}/.draft-{uuid.uuid4().hex}"
        n_records = 0
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for batch_slice in chain([first_slice], slices):
                records = (
                    _serialize_record(date, **row) for row in batch_slice.to_pylist()
                )
                members = (
                    zlib.compress(record, compression_level, GZIP_WBITS)
                    for record in records
                )
                file.write(b"".join(members))
                n_records += len(batch_slice)
        file_system.move(
            temp_path, f"{dir_path}/part-{TaskContext.get().partitionId():06}.warc.gz"
        )
        yield pa.record_batch({"n_records": [n_records]})

    captures = pages.select(
        "page_id", "url", empty_if_null("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("identity", F.sha2("payload", 256))
    with materialized(
        _find_original_captures(captures, min_revisit_bytes)
    ) as originals:
        originals = broadcast_if_small(
            originals,
            F.length("identity") + F.octet_length(empty_if_null("original.url")),
        )
        record_counts = (
            with_lookup_column(captures, F.col("identity"), originals, "original")
            .withColumn("original", _null_if_self_reference(F.col("original")))
            .mapInArrow(write_archive, "n_records bigint")
        )
        return record_counts.agg(F.sum("n_records")).first()[0] or 0


def _find_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicated payload of at least ``min_bytes``.

    Groups by SHA-256 because SHA-1, the standard WARC digest, is vulnerable to collision attacks.
    """
    return (
        captures.where(F.length("payload") >= min_bytes)
        .select("identity", F.struct("page_id", "url").alias("page"))
        .groupBy("identity")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )


def _null_if_self_reference(original: Column) -> Column:
    return F.when(~original["page_id"].eqNullSafe(F.col("page_id")), original)


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    identity: str,
    original: dict | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(identity, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(identity, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _record_id(payload_hash: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{payload_hash} {page_id} {url}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URL)
