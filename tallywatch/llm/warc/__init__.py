"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

from tallywatch.llm.warc.reader import read_warc, resolve_revisits
from tallywatch.llm.warc.writer import write_warc

__all__ = ["read_warc", "resolve_revisits", "write_warc"]
