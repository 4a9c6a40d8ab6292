"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from shopmart.llm.arrays import flatten_bytes, lengths_to_offsets, to_binary, to_strings
from shopmart.llm.piece_cache import ID_DTYPE, PieceCache
from shopmart.llm.words import Words, lower_ascii

CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 32
_IS_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# Detects whether a tokenizer encodes whitespace or encodes words differently depending on context.
_PROBE_TEXT = (
    " It's 12  o'clock,\tisn't it?\r\n\n\vÉté\f-- 3 4 . . the end. so; as: no! "
)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encode = tokenizer.encode_batch_fast
    ids = [
        encode([text], add_special_tokens=False)[0].ids for text in to_strings(texts)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_DTYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def _encode_joined(
    tokenizer: Tokenizer, words: pa.Array, separator: bytes
) -> np.ndarray:
    data, offsets = flatten_bytes(pc.binary_join_element_wise(words, b"", separator))
    return _encode(
        tokenizer, to_binary(data, np.append(offsets[::_WORDS_PER_CALL], len(data)))
    )[0]


def _encode_with_separator(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode arbitrary words as packed token ids, using the added space token as a delimiter."""
    ids = _encode_joined(tokenizer, words, b" ")
    ends = np.flatnonzero(ids == tokenizer.token_to_id(" "))
    return to_binary(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))


def _encode_words(
    tokenizer: Tokenizer, word_end_ids: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return the packed token ids of each word.

    An alphabetic word has at least one end-of-word token. If there is exactly one per word, those
    tokens mark the word boundaries, which is much cheaper than using a separator token.
    """
    is_alpha = pc.match_substring_regex(
        words.cast(pa.string(), safe=False), r"\A\pL+\z"
    )
    alpha_words = words.filter(is_alpha)
    other_words = words.filter(pc.invert(is_alpha))
    ids = _encode_joined(tokenizer, alpha_words, b"\n")
    offsets = np.append(0, np.flatnonzero(np.isin(ids, word_end_ids, kind="table")) + 1)
    is_aligned = len(offsets) == len(alpha_words) + 1
    alpha_ids = (
        to_binary(ids, offsets)
        if is_aligned
        else _encode_with_separator(tokenizer, alpha_words)
    )
    packed_ids = pa.concat_arrays(
        [_encode_with_separator(tokenizer, other_words), alpha_ids]
    )
    return packed_ids.take(pc.sort_indices(pc.sort_indices(is_alpha)))


def _pieces(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Split off trailing punctuation after a letter; return the pieces and per-text offsets."""
    follows_letter = (
        lower_ascii(words.data.take(words.ends - 2, mode="clip")) - ord("a") < 26
    )
    should_split = _IS_TRAILING_PUNCTUATION[words.data[words.ends - 1]] & (
        words.ends - words.starts > 1
    )
    should_split &= follows_letter
    boundaries = np.append(
        0, np.stack([words.starts, words.ends - should_split, words.ends], axis=1)
    )
    keep_mask = np.tile([False, True, False], len(should_split))
    keep_mask[2::3] = should_split
    return (
        to_binary(words.data, boundaries).filter(keep_mask),
        lengths_to_offsets(1 + should_split)[words.firsts],
    )


class WordEncoder:
    """Encodes texts with a JSON-serialized tokenizer, without adding special tokens.

    Text normalization dominates the library's runtime. If the tokenizer discards whitespace, words
    can be encoded independently, so their ids are cached. Otherwise, texts are encoded in full.
    """

    def __init__(self, description: str):
        self._description = description

    def _load(self) -> Tokenizer:
        # Disable parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _of_whole_texts(self) -> Tokenizer | None:
        """The full-text fallback tokenizer, or None if per-word encoding gives the same ids."""
        tokenizer = self._load()
        probe = pa.array([_PROBE_TEXT])
        ids_match = np.array_equal(
            _encode(tokenizer, probe)[0], self._word_by_word(probe)[0]
        )
        return None if ids_match else tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
        word_end_ids = [
            id_
            for token, id_ in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        encode = partial(_encode_words, tokenizer, np.array(word_end_ids, ID_DTYPE))
        return PieceCache(encode, CACHE_BYTES)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_offsets = _pieces(Words.of(texts))
        ids, id_offsets = self._cache.ids_of(pieces)
        return ids, id_offsets[piece_offsets]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        tokenizer = self._of_whole_texts
        return _encode(tokenizer, texts) if tokenizer else self._word_by_word(texts)
