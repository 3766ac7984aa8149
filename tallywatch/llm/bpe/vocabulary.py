"""Load a byte-level BPE vocabulary from a Hugging Face tokenizer file and compute its lookahead."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallywatch.sources import files

# The two common pre-tokenization patterns: one keeps a word's leading space, one drops whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_BARE_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and settings for BPE encoding and decoding.

    ``merges`` lists each rule's (left, right, merged) ids in priority order. ``inner_ids`` maps a
    byte to its initial token id, and ``final_ids`` does the same for the last byte of a word.
    Indexed by token id, ``lengths`` holds the number of text bytes a token covers, ``readable``
    holds those bytes plus a space at the end of a word, and ``decoded`` holds the output of the
    tokenizer's configured decoder, which joins tokens with ``separator``.
    """

    merges: list[tuple[int, int, int]]
    inner_ids: list[int]
    final_ids: list[int]
    lengths: list[int]
    lookahead: int
    special_ids: dict[str, int]
    word_pattern: str
    composes: bool
    lowers: bool
    readable: list[bytes]
    decoded: list[bytes]
    separator: bytes


def compute_lookahead_bound(
    merges: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return how many bytes of a word must follow a token before further input cannot change it.

    The encodings of a word's prefix and of the full word agree to the left of a boundary that
    starts at the end of the prefix. The boundary moves only when a rule merges the tokens on either
    side of it. It then shifts left by the length of the left token, which becomes the start of the
    token on its right. Rules apply in order, so one pass finds the longest such chain. Based on
    Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
    """
    lookahead_by_id: dict[int, int] = defaultdict(int)
    used_ids = set()
    for left, right, merged in merges:
        used_ids.update((left, right))
        if merged in used_ids:
            raise ValueError(f"token {merged} is used before a merge that makes it")
        lookahead_by_id[left] = max(
            lookahead_by_id[left], lookahead_by_id[right] + lengths[left]
        )
        lookahead_by_id[merged] = max(lookahead_by_id[merged], lookahead_by_id[left])
    return max(lookahead_by_id.values(), default=0)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a ``tokenizer.json``, raising ``ValueError`` if it uses unsupported features."""
    config = json.loads(files.read_text(spark, path))
    model = config["model"]
    token_to_id = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    word_pattern = _get_word_pattern(
        _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    )
    if word_pattern == BARE_WORD_PATTERN:
        normalizers = [step for step in normalizers if step != _WHITESPACE_NORMALIZER]
    normalizer_types = [step["type"] for step in normalizers]
    decoder_types = [
        step["type"] for step in _get_component_steps(config["decoder"], "decoders")
    ]
    _validate_tokenizer(config, normalizer_types, decoder_types)

    alphabet = _byte_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab_size = max((token_to_id | special_ids).values()) + 1
    lengths = [0] * vocab_size
    readable = [b""] * vocab_size
    raw_tokens = [b""] * vocab_size
    for token, token_id in (token_to_id | special_ids).items():
        stem = token.removesuffix(word_suffix)
        token_bytes = (
            token.encode()
            if token in special_ids
            else bytes(map(char_to_byte.get, stem))
        )
        lengths[token_id], raw_tokens[token_id] = len(token_bytes), token.encode()
        readable[token_id] = token_bytes if stem == token else token_bytes + b" "
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return Vocabulary(
        merges=merges,
        inner_ids=[token_to_id[char] for char in alphabet],
        final_ids=[token_to_id[char + word_suffix] for char in alphabet],
        lengths=lengths,
        lookahead=compute_lookahead_bound(merges, lengths),
        special_ids=special_ids,
        word_pattern=word_pattern,
        composes="NFC" in normalizer_types,
        lowers="Lowercase" in normalizer_types,
        readable=readable,
        decoded=readable if decoder_types else raw_tokens,
        separator=b"" if decoder_types else b" ",
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    byte_chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in byte_chars
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [*splits, {"type": "ByteLevel", "add_prefix_space": False} as byte_level]:
            use_regex = byte_level.get("use_regex", True)
            if use_regex and not splits:
                return SPACE_PREFIXED_WORD_PATTERN
            if not use_regex and splits == [_BARE_WORD_PRE_TOKENIZER]:
                return BARE_WORD_PATTERN
    raise ValueError("unsupported tokenizer: its pre-tokenizer")


def _validate_tokenizer(
    config: dict, normalizer_types: list[str], decoder_types: list[str]
) -> None:
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    violations = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "normalizer": normalizer_types
        not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]),
        "decoder": decoder_types not in ([], ["ByteLevel"]),
        "added tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if unsupported := [
        component for component, is_unsupported in violations.items() if is_unsupported
    ]:
        raise ValueError(f"unsupported tokenizer: its {', '.join(unsupported)}")
