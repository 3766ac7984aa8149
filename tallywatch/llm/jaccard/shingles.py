"""Text shingling, global rarest-first shingle ordering, and prefix extraction.

Shingles are stored as 64-bit hashes. For two sets of 10,000 shingles, the probability of a hash
collision between them is under 1 in 10^11.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallywatch.llm.tasks import apply_batch_udf, prepare_workers, slice_batches

# Prefixes are extended so that similar sets share this many prefix shingles. This prunes texts that
# only happen to have a phrase in common (Wang, Li and Feng, "Can we beat the prefix filtering?").
REQUIRED_MATCHES = 4

# Frequencies are counted in 2^22 hash buckets, so the global ordering takes 16 MB at any scale.
BUCKET_BITS = 22
N_CHUNKS = 1_024

# Each shingle flips one bit of its set's bitmap, so the Hamming distance between bitmaps is at most
# the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
BITMAP_BITS = 512

PROFILE_SCHEMA = (
    "size int, set_digest binary, group_digest binary, prefix array<bigint>, n_rare int, "
    "bitmap array<bigint>"
)

# Cache recent shingle sets to avoid re-shingling a text that appears in many pairs.
_MAX_CACHED_SETS = 16

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each shingle has ``shingle_words``
    words, and a shorter text yields a single shingle. A null text, or one without words, has an
    empty set and matches nothing.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in sorted order."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = hashes[:-1] * _ODD_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def prefix_length(self, size: int) -> int:
        return size - math.ceil(self.ratio * size) + REQUIRED_MATCHES


def compare_sets(text: Column, other_text: Column, similarity: Similarity) -> Column:
    """Count the shingle intersection (``n_common``) and union (``n_either``) of binary texts."""

    def make_batch_fn() -> Callable[[list], list]:
        get_shingles = lru_cache(_MAX_CACHED_SETS)(similarity.shingles)

        def compare(texts: list[bytes]) -> tuple[int, int]:
            left, right = map(get_shingles, texts)
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            return n_common, len(left) + len(right) - n_common

        return lambda pairs: list(map(compare, pairs))

    return apply_batch_udf(
        F.array(text, other_text), "n_common bigint, n_either bigint", make_batch_fn
    )


def build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``key`` and the ``PROFILE_SCHEMA`` columns for each binary ``text``.

    Identical sets share a ``set_digest``; sets of equal size and prefix share a ``group_digest``.
    Each of the first ``n_rare`` prefix shingles occurs in at most about a millionth of all sets.
    """
    freq_broadcast = texts.sparkSession.sparkContext.broadcast(
        _count_document_frequencies(texts, similarity)
    )

    def make_batch_fn() -> Callable[[list], list]:
        frequencies = freq_broadcast.value
        rare_threshold = 4 * frequencies.mean() + 64

        def build_profile(text: bytes) -> tuple:
            shingles = similarity.shingles(text)
            size = len(shingles)
            counts = frequencies[_bucket_indices(shingles)]
            prefix_indices = np.argsort(counts, kind="stable")[
                : similarity.prefix_length(size)
            ]
            prefix = shingles[prefix_indices].view(np.int64)
            n_rare = np.count_nonzero(counts[prefix_indices] <= rare_threshold)
            digests = xxh3_128_digest(shingles), xxh3_128_digest(prefix, size)
            return size, *digests, prefix, n_rare, _build_bitmap(shingles)

        return lambda values: list(map(build_profile, values))

    profiles = texts.select(
        "key",
        apply_batch_udf(F.col("text"), PROFILE_SCHEMA, make_batch_fn).alias("profile"),
    )
    return profiles.select("key", "profile.*")


def _bucket_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - BUCKET_BITS)).view(np.int64)


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    flips = np.bincount(
        shingles.view(np.int64) & (BITMAP_BITS - 1), minlength=BITMAP_BITS
    )
    return np.packbits(flips & 1).view(np.int64)


def _count_document_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count document frequency per hash bucket. The counts affect performance, never results."""
    prepare_workers(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                counts[_bucket_indices(similarity.shingles(text))] += 1
        yield from _compress_counts(dict(enumerate(counts.reshape(N_CHUNKS, -1))))

    schema = "chunk bigint, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    frequencies = np.zeros(1 << BUCKET_BITS, np.uint32)
    for chunk, counts in (
        partial_counts.repartition("chunk")
        .mapInArrow(_sum_chunk_counts, schema)
        .collect()
    ):
        frequencies.reshape(N_CHUNKS, -1)[chunk] = _decompress_counts(counts)
    return frequencies


def _sum_chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in slice_batches(batches):
        for chunk, counts in zip(*batch.to_pydict().values()):
            totals[chunk] = totals.get(chunk, 0) + _decompress_counts(counts).astype(
                np.int64
            )
    max_count = np.iinfo(np.uint32).max
    yield from _compress_counts(
        {chunk: np.minimum(total, max_count) for chunk, total in totals.items()}
    )


def _compress_counts(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_chunks := {
        chunk: counts for chunk, counts in chunks.items() if counts.any()
    }:
        compressed = [
            zlib.compress(counts.astype("<u4"), 1) for counts in nonzero_chunks.values()
        ]
        yield pa.record_batch({"chunk": list(nonzero_chunks), "counts": compressed})


def _decompress_counts(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), "<u4")
