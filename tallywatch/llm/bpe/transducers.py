"""Streaming BPE encoder and decoder: state machines that convert between text and token ids.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

import codecs
import struct
import unicodedata
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import regex

from tallywatch.llm.bpe.vocabulary import Vocabulary

# Maximum lookahead, in characters, that any word pattern needs to find a word boundary.
PATTERN_LOOKAHEAD = 3

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32

_TOMBSTONE = -1


def pack(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack(packed: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(packed) // 4}I", packed)


class _WordCache(dict):
    """Bounded cache of token ids for short words, cleared when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """Incrementally encode text chunks of any size, emitting tokens later input cannot change.

    Between chunks it buffers only a possible special-token prefix, one base character with its
    combining marks, a few characters at a possible word boundary, and the tail of an incomplete
    word needed for the vocabulary's lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = {rule[:2]: rank for rank, rule in enumerate(vocabulary.merges)}
        self._words = regex.compile(vocabulary.word_pattern)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._memo = _WordCache(lambda word: self._end_word(word.encode()))
        self._unscanned = ""
        self._uncomposed = ""
        self._unsplit = ""
        self._unstable = b""

    @property
    def n_held(self) -> int:
        """Number of characters and bytes buffered but not yet emitted."""
        return sum(
            map(len, (self._unscanned, self._uncomposed, self._unsplit, self._unstable))
        )

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume a chunk and return finalized ids. ``last`` flushes and resets the encoder."""
        text = self._unscanned + chunk
        safe_end = len(text) if last else len(text) - self._longest_special + 1
        emitted, position = [], 0
        for special_match in self._specials.finditer(text):
            if special_match.start() >= safe_end:
                break
            emitted.append(
                self._feed_plain(text[position : special_match.start()], last=True)
            )
            emitted.append(pack([self._vocabulary.special_ids[special_match[0]]]))
            position = special_match.end()
        safe_end = max(safe_end, position)
        emitted.append(self._feed_plain(text[position:safe_end], last))
        self._unscanned = text[safe_end:]
        return b"".join(emitted)

    def _feed_plain(self, chunk: str, last: bool) -> bytes:
        words, partial_word = self._split(self._normalize(chunk, last), last)
        carryover_ids = b""
        if words and self._unstable:
            carryover_ids, self._unstable = (
                self._end_word(self._unstable + words.pop(0).encode()),
                b"",
            )
        word_ids = b"".join(map(self._memo.__getitem__, words))
        return carryover_ids + word_ids + self._extend_word(partial_word.encode())

    def _normalize(self, chunk: str, last: bool) -> str:
        if self._vocabulary.composes:
            text = unicodedata.normalize("NFC", self._uncomposed + chunk)
            split_pos = len(text) if last else max(len(text) - 1, 0)
            while 0 < split_pos < len(text) and unicodedata.combining(text[split_pos]):
                split_pos -= 1
            chunk, self._uncomposed = text[:split_pos], text[split_pos:]
        # Lowercasing is per character, so a capital sigma never becomes a word-final sigma.
        return chunk.replace("Σ", "σ").lower() if self._vocabulary.lowers else chunk

    def _split(self, chunk: str, last: bool) -> tuple[list[str], str]:
        """Return the complete words and the confirmed prefix of the next word."""
        text, self._unsplit = self._unsplit + chunk, ""
        if last:
            return self._words.findall(text), ""
        words = []
        safe_end = len(text) - PATTERN_LOOKAHEAD
        for word in self._words.finditer(text):
            if word.end() > safe_end:
                split_pos = max(word.start(), word.end() - PATTERN_LOOKAHEAD)
                self._unsplit = text[split_pos:]
                return words, text[word.start() : split_pos]
            words.append(word[0])
        return words, ""

    def _extend_word(self, new_bytes: bytes) -> bytes:
        """Append bytes to an incomplete word and emit the tokens before the lookahead window."""
        vocabulary = self._vocabulary
        self._unstable += new_bytes
        if len(self._unstable) <= 2 * vocabulary.lookahead:
            return b""
        stable_ids, n_consumed = [], 0
        for token in self._merge(
            [vocabulary.inner_ids[byte] for byte in self._unstable]
        ):
            if (
                n_consumed + vocabulary.lengths[token]
                >= len(self._unstable) - vocabulary.lookahead
            ):
                break
            stable_ids.append(token)
            n_consumed += vocabulary.lengths[token]
        self._unstable = self._unstable[n_consumed:]
        return pack(stable_ids)

    def _end_word(self, word: bytes) -> bytes:
        symbols = list(map(self._vocabulary.inner_ids.__getitem__, word))
        symbols[-1] = self._vocabulary.final_ids[word[-1]]
        return pack(self._merge(symbols))

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply the highest-priority merge rule, leftmost first, until no rule applies.

        Each token is stored at the index of its first byte.
        """
        get_rank = self._ranks.get
        merges = self._vocabulary.merges
        lengths = self._vocabulary.lengths
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        queue = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = merges[rank]
            if (
                symbols[pos] != left
                or symbols[right_pos := pos + lengths[left]] != right
            ):
                continue
            symbols[pos], symbols[right_pos] = merged, _TOMBSTONE
            prev_pos = pos - 1
            next_pos = pos + lengths[merged]
            while prev_pos > 0 and symbols[prev_pos] == _TOMBSTONE:
                prev_pos -= 1
            if pos and (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(queue, (rank, prev_pos))
            if (
                next_pos < len(symbols)
                and (rank := get_rank((merged, symbols[next_pos]))) is not None
            ):
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Decoder:
    """Incrementally decode id chunks of any size, emitting each character once it is complete.

    The only state is whether a text has started and up to three bytes of an incomplete UTF-8
    sequence. Invalid bytes are replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self._bytes = dict(
            enumerate(vocabulary.readable if readable else vocabulary.decoded)
        )
        self._separator = b"" if readable else vocabulary.separator
        self._begun, self._open = False, b""

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """Consume ids and return completed characters. ``last`` flushes and resets the decoder."""
        data = self._separator.join(filter(None, map(self._bytes.get, ids)))
        if data and self._begun:
            data = self._separator + data
        self._begun = not last and (self._begun or bool(data))
        data = self._open + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", last)
        self._open = data[n_consumed:]
        return text
