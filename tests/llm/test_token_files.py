"""Tests for patched frame-of-reference (PFOR) encoding and the token ID files that use it."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmart.llm.pfor import decode_blocks, encode_blocks
from shopmart.llm.queries import WORD_TOKENIZER_FILE
from shopmart.llm.token_files import TokenFile, read_token_files, write_token_files
from shopmart.llm.word_encoder import WordEncoder
from tests.llm.brute_force import generate_words, with_conflicting_columns


def test_encoded_block_matches_documented_layout():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[2] += 0x0246
    data, offsets = encode_blocks(values, percentile=90)
    header = b"\xe8\x03\0\0\x01\x01\x02"
    bit_plane = b"\x55" * 16
    exception = b"\x02\x23\x01"
    assert data.tobytes() == header + bit_plane + exception
    assert offsets.tolist() == [0, 26]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1)),
    st.integers(1, 70),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip_preserves_values(values, num_repeats, percentile):
    values = np.array(values * num_repeats, np.uint32)
    assert np.array_equal(
        decode_blocks(*encode_blocks(values, percentile))[: len(values)], values
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_encoder_matches_full_text_tokenization(tokenizers_dir, name):
    tokenizer_json = (tokenizers_dir / name).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [*"   'sİΣé\xa0\x85\x1c\n\t12.日😀\0", "'LL", "word", "<|endoftext|>"]

    @settings(database=None, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join) | st.text()))
    def assert_matches_reference(texts):
        ids, offsets = encoder(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_matches_reference()


def test_token_files_store_all_documents_in_order(
    spark, docs_of, tokenizers_dir, tmp_path, many_tasks
):
    tokenizer_json = (tokenizers_dir / WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
    texts = {7 * n % 101 - 50: " ".join(generate_words(n, n)) for n in range(100)}
    texts |= {
        200: None,
        201: "a" + " " * 3_000_000 + "long text " * 9000,
        202: "The end.",
    }
    docs_df = with_conflicting_columns(
        docs_of([*texts.items(), (202, "The end."), (None, "x")]), "ids", "start"
    )
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        docs_df, str(output_dir), WordEncoder(tokenizer_json), 2, file_bytes=1
    )
    # Simulate a partial file left by a lost executor.
    (output_dir / "tokens-0-unfinished.pfor").write_bytes(b"cut short")

    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    token_stream = []
    expected = []
    for doc_id in sorted(texts):
        ids = [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            2,
        ]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )
    assert manifest_df.count() > 8
    for entry in manifest_df.where("n_tokens > 300").collect():
        with pa.OSFile(str(output_dir / entry.file)) as file:
            assert (
                TokenFile(file).tokens(130, 300).tolist()
                == token_stream[entry.start :][130:300]
            )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), WordEncoder(tokenizer_json), 2)


def test_empty_input_writes_no_token_files(spark, docs_of, tmp_path):
    assert (
        write_token_files(docs_of([]), str(tmp_path), WordEncoder("{}"), 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(b"\0" * 100))
