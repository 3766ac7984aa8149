"""Byte-pair encoding and decoding in constant memory, regardless of text or word length."""

from tallywatch.llm.bpe.columns import decode_tokens, encode_texts, round_trip
from tallywatch.llm.bpe.vocabulary import Vocabulary, load_vocabulary

__all__ = [
    "Vocabulary",
    "decode_tokens",
    "encode_texts",
    "load_vocabulary",
    "round_trip",
]
