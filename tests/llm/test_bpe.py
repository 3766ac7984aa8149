import json
import random
from dataclasses import replace
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.llm.bpe import decode_tokens, encode_texts, load_vocabulary, round_trip
from tallywatch.llm.bpe.transducers import Decoder, Encoder, pack, unpack
from tallywatch.llm.bpe.vocabulary import compute_lookahead_bound
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    generate_words,
    tokenizer_path,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a e t r s ll ve THE ing ' '' 's 'RE ! ... 7 42 ² é É ß İ Σ ΟΔΟΣ 漢字 🙂 🇩🇪 </w>".split(),
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "endoftext", "|>"],
    *[
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u200b",
        "\ufeff",
    ],
    *["\u0301", "\u0323", "\u0338", "\u1100", "\u1161", "\u11a8", "\u212b"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(spark, path):
    return load_vocabulary(spark, path)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    encoded_chunks = [
        encoder.feed("".join(chunk)) for chunk in batched(text, chunk_size)
    ]
    return list(unpack(b"".join(encoded_chunks) + encoder.feed("", last=True)))


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.integers(1, 30)
)
def test_encoding_matches_reference_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    assert encode_in_chunks(encoder, text, chunk_size) == get_reference_token_ids(
        library, text
    )
    assert list(unpack(encoder.feed(text, last=True))) == get_reference_token_ids(
        library, text
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 300) | st.integers(49_000, 51_000), max_size=30),
    st.integers(1, 5),
)
def test_decoding_matches_reference_for_any_ids(vocabulary, library, ids, chunk_size):
    decoder = Decoder(vocabulary)
    decoded_chunks = [decoder.feed(chunk) for chunk in batched(ids, chunk_size)]
    expected = library.decode(ids, skip_special_tokens=False)
    assert "".join(decoded_chunks) + decoder.feed([], last=True) == expected


@pytest.mark.parametrize("unit", ["a", "ab", "!'", " ", "漢🙂", None])
def test_encodes_very_long_word_in_bounded_memory(encoder, vocabulary, library, unit):
    word = unit * 60_000 if unit else "".join(generate_words(random.Random(5), 12_000))
    encoded_chunks = []
    for chunk in batched(word, 997):
        encoded_chunks.append(encoder.feed("".join(chunk)))
        assert encoder.n_held <= 2 * vocabulary.lookahead + 32 < len(word) / 2
    encoded_chunks.append(encoder.feed("s", last=True))
    assert list(unpack(b"".join(encoded_chunks))) == get_reference_token_ids(
        library, word + "s"
    )


def test_merge_chain_requires_full_length_lookahead(vocabulary):
    """With merges ranked yz, xy, wx and so on, the last letter determines how the first merge."""
    letter_ids = [vocabulary.inner_ids[byte] for byte in b"abcdefghijklmnopqrstuvwxyz"]
    pairs = list(zip(letter_ids, letter_ids[1:]))[::-1]
    merges = [
        (*pair, len(vocabulary.lengths) + rank) for rank, pair in enumerate(pairs)
    ]
    lengths = vocabulary.lengths + [2] * len(merges)
    assert compute_lookahead_bound(merges, lengths) == 25

    chain_vocab = replace(
        vocabulary, merges=merges, lengths=lengths, lookahead=25, special_ids={}
    )
    word = "abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxy" * 20
    expected = list(unpack(Encoder(chain_vocab).feed(word, last=True)))
    assert encode_in_chunks(Encoder(chain_vocab), word, 1) == expected
    assert (
        encode_in_chunks(Encoder(replace(chain_vocab, lookahead=4)), word, 1)
        != expected
    )


def test_rejects_out_of_order_merges_and_unsupported_normalizer(spark, path, tmp_path):
    with pytest.raises(ValueError, match="used before"):
        compute_lookahead_bound([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])
    with open(path, encoding="utf-8") as file:
        tokenizer_config = json.load(file) | {"normalizer": {"type": "NFKD"}}
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(spark, str(tmp_path / "other.json"))


def test_dataframe_round_trip_handles_edge_cases(vocabulary, library):
    texts = [None, "", " ", "Twice's 🙂", "Twice's 🙂", "".join(FRAGMENTS) * 500]
    df = with_conflicting_columns(make_documents(texts))
    ids = [get_reference_token_ids(library, text) for text in texts]
    decoded = library.decode_batch(ids, skip_special_tokens=False)

    array_df = decode_tokens(encode_texts(df, vocabulary), vocabulary)
    assert rows(array_df, "token_ids", "decoded") == list(zip(map(tuple, ids), decoded))
    packed_df = decode_tokens(encode_texts(df, vocabulary, packed=True), vocabulary)
    assert rows(packed_df, "decoded") == list(zip(decoded))
    round_trip_df = round_trip(df, vocabulary)
    assert rows(round_trip_df, "token_ids", "decoded") == list(
        zip(map(pack, ids), decoded)
    )
    assert_conflicting_columns_preserved(round_trip_df)
    assert round_trip(make_documents([]), vocabulary).isEmpty()


def test_readable_decoding_skips_null_and_unknown_ids(vocabulary, library):
    ids = get_reference_token_ids(library, "déjà vu 🙂")
    df = make_df("token_ids array<int>", [([None, -1, *ids, 10**6],), (None,)])
    decoded = rows(decode_tokens(df, vocabulary, readable=True), "decoded")
    assert [text.strip() for text, in decoded] == ["déjà vu 🙂", ""]
