"""Locate the WARC records that start in a byte range without scanning from the start of the file."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"

MAX_HEADER_BYTES = 16 << 20
READ_BYTES = 8 << 10

# Maximum bytes in a DEFLATE stored (uncompressed) block before a new block header is required.
MAX_STORED_BLOCK = 65_535


class Member(NamedTuple):
    """The byte range ``[offset, end)``: a record, or a corrupt region if ``headers`` is None."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes = b""


def read_members_in_range(
    archive: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Member]:
    """Yield each record that starts in the range, in full, and any corrupt region that follows it.

    Ranges that partition a file yield each member exactly once, regardless of split boundaries.
    """
    member = (
        _find_anchor_member(archive, file_size, start, end)
        if start
        else _find_next_member(archive, 0, file_size)
    )
    if start == 0 and (member is None or member.offset > 0):
        yield Member(0, member.offset if member else file_size)
    while member and member.offset < end:
        next_member = _decode_member(archive, member.end) or _find_next_member(
            archive, member.end, file_size
        )
        if member.offset >= start:
            yield member
            next_offset = next_member.offset if next_member else file_size
            if next_offset > member.end:
                yield Member(member.end, next_offset)
        member = next_member


def _find_anchor_member(
    archive: BinaryIO, file_size: int, start: int, end: int
) -> Member | None:
    """Find a top-level record to scan from, backtracking if the range's first may be nested."""
    member = _find_next_member(archive, start, end)
    lookback_bytes = MAX_STORED_BLOCK
    while member and start and not _is_top_level(archive, file_size, member):
        start = max(start - lookback_bytes, 0)
        lookback_bytes = lookback_bytes * 2
        member = _find_next_member(archive, start, end)
    return member


def _is_top_level(archive: BinaryIO, file_size: int, member: Member) -> bool:
    """Return True if the member cannot belong to an archive nested in another record's payload.

    Nested members are only visible within a single stored block, so a contiguous run of them can
    neither exceed that block size nor reach the end of the file.
    """
    current = member
    while (
        current
        and current.end < file_size
        and current.end - member.offset <= MAX_STORED_BLOCK
    ):
        current = _decode_member(archive, current.end)
    return current is not None


def _find_next_member(archive: BinaryIO, start: int, end: int) -> Member | None:
    """Scan the range for gzip magic bytes and return the first member that decodes as a record."""
    for position in range(start, end, READ_BYTES):
        archive.seek(position)
        data = archive.read(min(READ_BYTES, end - position) + len(GZIP_MAGIC) - 1)
        for match in re.finditer(GZIP_MAGIC, data):
            if member := _decode_member(archive, position + match.start()):
                return member
    return None


def _decode_member(archive: BinaryIO, offset: int) -> Member | None:
    """Decode the member at ``offset``. Return None for invalid WARC headers, length or checksum."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    record = bytearray()

    def decompress_next_chunk() -> None:
        if decompressor.eof or not (data := archive.read(READ_BYTES)):
            raise ValueError("the member ends too early")
        record.extend(decompressor.decompress(data))

    try:
        while (header_end := record.find(BLANK_LINE)) < 0:
            if not b"WARC/".startswith(record[:5]) or len(record) > MAX_HEADER_BYTES:
                return None
            decompress_next_chunk()
        headers = _parse_headers(record[:header_end].decode(errors="replace"))
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(headers["content-length"])
        while not decompressor.eof and len(record) <= block_end + len(BLANK_LINE):
            decompress_next_chunk()
    except (zlib.error, ValueError):
        return None
    if (
        not decompressor.eof
        or len(record) < block_end
        or record[block_end:].strip(b"\r\n")
    ):
        return None
    end = archive.tell() - len(decompressor.unused_data)
    return Member(offset, end, headers, bytes(record[block_start:block_end]))


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse WARC headers into a dict keyed by lowercase name. Repeated fields keep the last value."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("not a WARC header")
    return headers
