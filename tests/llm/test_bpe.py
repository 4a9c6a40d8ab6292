"""Test pre-tokenization against the reference regex and token IDs against tiktoken."""

import sys
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmart.llm.arrays import flatten_bytes, to_binary
from shopmart.llm.bpe import BytePairCodec, Vocabulary
from shopmart.llm.pretokenizer import find_piece_offsets
from shopmart.llm.queries import RANKS_FILE
from tests.llm.brute_force import (
    SPLIT_PATTERN,
    build_tiktoken_encoding,
    generate_words,
    read_ranks,
    with_conflicting_columns,
)

FRAGMENTS = [*"'''   stmdlrevS1½.-é日😀\n\t\xa0\x1c\0", "'ll", "'re", "the", "a" * 30]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join))


@pytest.fixture(scope="module")
def ranks(tokenizers_dir):
    return read_ranks(tokenizers_dir / RANKS_FILE)


@pytest.fixture(scope="module")
def check(ranks):
    """Return a function asserting that token IDs match tiktoken and decode back to the input."""
    default_vocabulary = Vocabulary(ranks)
    reference = build_tiktoken_encoding(ranks)

    def assert_matches_tiktoken(
        texts: list[str], vocabulary: Vocabulary = default_vocabulary
    ) -> None:
        ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == list(map(reference.encode_ordinary, texts))
        assert vocabulary.decode(ids, offsets).to_pylist() == [
            text.encode() for text in texts
        ]

    return assert_matches_tiktoken


@settings(database=None, deadline=None, max_examples=500)
@given(TEXTS)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    expected = [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]
    assert to_binary(data, find_piece_offsets(data, offsets)).to_pylist() == expected


@settings(database=None, deadline=None)
@given(texts=TEXTS | st.lists(st.text()))
def test_token_ids_match_tiktoken(check, texts):
    check(texts)


def test_encodes_all_unicode_planes_and_very_long_pieces(check):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 17) if not 0xD800 <= cp < 0xE000
    ]
    check([f"a{chr(cp)}1 {chr(cp)}." for cp in code_points])
    check(["ab" * 10_000, " " * 3000 + "x", "".join(generate_words(0, 500))])


def test_cache_overflow_does_not_affect_encoding(check, ranks, monkeypatch):
    monkeypatch.setattr("shopmart.llm.bpe.CACHE_BYTES", 2000)
    vocabulary = Vocabulary(ranks)
    for seed in (0, 1, 0, 2, 1):
        check([" ".join(generate_words(seed, 100))], vocabulary)


@settings(database=None, deadline=None)
@given(st.lists(st.binary()))
def test_invalid_utf8_round_trips(byte_strings):
    vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    byte_strings = [*byte_strings, b"\xc3", b"\xa9", b"a\xe2\x80", b"\x99"]
    assert (
        vocabulary.decode(*vocabulary.encode(pa.array(byte_strings))).to_pylist()
        == byte_strings
    )


def test_codec_encodes_and_decodes_each_dataframe_row(
    spark, docs_of, ranks, tokenizers_dir
):
    codec = BytePairCodec(spark, tokenizers_dir / RANKS_FILE)
    reference = build_tiktoken_encoding(ranks)
    texts = {
        1: "Ça va? It's 42.",
        None: "<|endoftext|>",
        3: None,
        4: "",
        5: "long text " * 300_000,
    }
    docs = with_conflicting_columns(
        docs_of([*texts.items(), (1, texts[1])]), "ids", "Offsets", "decoded"
    )
    encoded = codec.encode(docs)
    decoded = codec.decode(encoded).collect()
    assert len(decoded) == 6
    assert all(row.decoded == (texts[row.doc_id] or "").encode() for row in decoded)
    for row in encoded.where("size(ids) < 100").collect():
        text = (texts[row.doc_id] or "").encode()
        assert row.ids == reference.encode_ordinary(text.decode())
        spans = [text[start:end] for start, end in pairwise([*row.offsets, len(text)])]
        assert spans == reference.decode_tokens_bytes(row.ids)
    assert codec.decode(codec.encode(docs_of([]), packed=True)).collect() == []
    invalid_ids = spark.createDataFrame(
        [([-1, None, 10**6],), (None,)], "ids array<int>"
    )
    assert [row.decoded.decode() for row in codec.decode(invalid_ids).collect()] == [
        "�" * 3,
        "",
    ]
