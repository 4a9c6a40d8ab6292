"""Vectorized word splitting and hashing, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shopmart.llm.arrays import flatten_bytes

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += _GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_blocks + lengths.astype(np.uint64) * _GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the n-gram of ``width`` words at each start."""
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined ^= hashes[offset:].take(starts)
        combined *= _MIX_MULTIPLIER_1
        combined ^= combined >> 29
    return combined


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return data | (data - ord("A") < 26).view(np.uint8) << 5


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a shared byte buffer."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The index of each text's first word, followed by the total word count.
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, and tab through carriage return)."""
        data, offsets = flatten_bytes(texts)
        return cls.where((data != ord(" ")) & (data - ord("\t") > 4), data, offsets)

    @classmethod
    def where(cls, mask: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Build a word from each run of bytes selected by ``mask``, splitting at text boundaries."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = mask[:-1] & mask[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(mask & ~continues_word[:-1])
        ends = np.flatnonzero(mask & ~continues_word[1:])
        return cls(data, offsets, starts, ends + 1, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Hash each word, optionally lowercasing ASCII letters first."""
        return hash_spans(
            lower_ascii(self.data) if lower else self.data, self.starts, self.ends
        )
