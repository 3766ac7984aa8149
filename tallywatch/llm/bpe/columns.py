"""Encode and decode DataFrame columns without a shuffle, broadcasting only the vocabulary.

Rows are processed independently, so duplicates are preserved and empty input gives empty output.
Null text produces no tokens, and null ids decode to an empty string. Output columns overwrite
existing columns of the same name; all other columns are preserved.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallywatch.llm.bpe.transducers import Decoder, Encoder, unpack
from tallywatch.llm.bpe.vocabulary import Vocabulary
from tallywatch.llm.rows import empty_if_null
from tallywatch.llm.tasks import apply_batch_udf

# Chunk size fed to the encoder or decoder, in characters, ids or bytes of packed ids.
PIECE_LENGTH = 16_384


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add ``token_ids`` as an array, or as little-endian uint32 bytes if ``packed`` is set.

    Special tokens in the text are mapped to their ids, and none are added. The ids match the
    tokenizers library, except around new characters where its Unicode tables differ from Python's.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make_batch_fn() -> Callable[[list], list]:
        encoder = Encoder(broadcast_vocab.value)
        format_ids = bytes if packed else unpack
        return lambda texts: [format_ids(_encode(encoder, text)) for text in texts]

    ids = apply_batch_udf(
        empty_if_null(text_column), "binary" if packed else "array<int>", make_batch_fn
    )
    return df.withColumn("token_ids", ids)


def decode_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add a ``decoded`` column from the array or packed ids produced by :func:`encode_texts`.

    If the tokenizer file defines no decoder, the raw tokens are joined with spaces, as in the
    tokenizers library. Set ``readable`` to reconstruct the words instead.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    packed = df.select(ids_column).schema[0].dataType == BinaryType()

    def make_batch_fn() -> Callable[[list], list]:
        decoder = Decoder(broadcast_vocab.value, readable)
        return lambda batch: [_decode_ids(decoder, ids or b"", packed) for ids in batch]

    return df.withColumn(
        "decoded", apply_batch_udf(F.col(ids_column), "string", make_batch_fn)
    )


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add packed ``token_ids`` and their ``decoded`` text in a single Python UDF pass."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make_batch_fn() -> Callable[[list], list]:
        encoder = Encoder(broadcast_vocab.value)
        decoder = Decoder(broadcast_vocab.value)

        def encode_and_decode(text: str) -> tuple[bytes, str]:
            ids = _encode(encoder, text)
            return ids, _decode_ids(decoder, ids, packed=True)

        return lambda texts: list(map(encode_and_decode, texts))

    result = apply_batch_udf(
        empty_if_null(text_column), "token_ids binary, decoded string", make_batch_fn
    )
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _pieces(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    for start in range(0, len(sequence), PIECE_LENGTH):
        yield sequence[start : start + PIECE_LENGTH], start + PIECE_LENGTH >= len(
            sequence
        )


def _encode(encoder: Encoder, text: str) -> bytes:
    return b"".join(encoder.feed(chunk, last) for chunk, last in _pieces(text))


def _decode_ids(decoder: Decoder, ids: Sequence[int], packed: bool) -> str:
    return "".join(
        decoder.feed(unpack(chunk) if packed else chunk, last)
        for chunk, last in _pieces(ids)
    )
