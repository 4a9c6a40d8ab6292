"""Byte-level BPE encoding and decoding using a token rank file.

Texts are split into pieces by :mod:`shopmart.llm.pretokenizer`. Each worker caches encoded
pieces, and cache misses go through BPE merging in batches of equal length.
"""

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopmart.llm.arrays import flatten_bytes, lengths_to_offsets, to_binary, to_lists
from shopmart.llm.piece_cache import ID_DTYPE, PieceCache
from shopmart.llm.pretokenizer import find_piece_offsets
from shopmart.llm.tasks import replace_column
from shopmart.sources.files import read_small_file

CACHE_BYTES = 16 << 20
# Longer pieces are merged individually with a heap to avoid quadratic cost in their length.
_MAX_BATCHED_PIECE_LENGTH = 48
_NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A ranked BPE vocabulary. Adjacent tokens merge by concatenation, lowest rank first."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        self._ranks = ranks
        self._tokens = pa.array(list(ranks))
        self._token_ranks = np.array([*ranks.values(), -1])
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK], np.int32)
        # Unassigned ids and the final out-of-range slot decode to the replacement character.
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            token_bytes[rank] = token
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array(list(map(len, token_bytes)), np.int32)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces, CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        piece_offsets = find_piece_offsets(data, offsets)
        ids, id_offsets = self._cache.ids_of(to_binary(data, piece_offsets))
        return ids, id_offsets[np.searchsorted(piece_offsets, offsets)]

    def byte_offsets(self, ids: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset within its text."""
        starts = lengths_to_offsets(self._lengths.take(ids))
        return (
            starts[:-1] - np.repeat(starts[text_offsets[:-1]], np.diff(text_offsets))
        ).astype(ID_DTYPE)

    def decode(self, ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        """Decode token ids into the bytes of each text."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = flatten_bytes(tokens)
        return to_binary(data, token_offsets[text_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece as packed token ids. Pieces already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(pieces)
        # Each piece's ids are written starting at its byte offset; unused slots stay -1.
        id_buffer = np.full(len(data), -1)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        id_buffer[starts] = self._token_ranks[
            pc.index_in(pieces, self._tokens).fill_null(-1)
        ]
        is_unknown = id_buffer[starts] < 0
        is_long = lengths > _MAX_BATCHED_PIECE_LENGTH
        for start, length in zip(
            starts[is_unknown & is_long], lengths[is_unknown & is_long]
        ):
            ids = self._merge_one(data[start : start + length].tobytes())
            id_buffer[start : start + len(ids)] = ids
        is_batched = is_unknown & ~is_long
        for piece_starts, ids in self._merge_many(
            data, starts[is_batched], lengths[is_batched]
        ):
            id_buffer[piece_starts[:, None] + np.arange(ids.shape[1])] = ids
        return to_binary(
            id_buffer[id_buffer >= 0].astype(ID_DTYPE),
            lengths_to_offsets(id_buffer >= 0)[offsets],
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._pair_ranks[indices].reshape(left.shape)

    def _merge_many(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized BPE merges to a matrix with one piece per row, longest pieces first.

        Each step adds the pieces of the current width, yields the start offsets and token ids of
        fully merged pieces, and merges one pair in every remaining row.
        """
        max_length = lengths.max(initial=1)
        piece_starts, tokens = np.empty(0, np.int64), np.empty(
            (0, max_length), np.int64
        )
        # Column i holds the rank of merging tokens i and i + 1; the last column has no rank.
        ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = self._of_byte[data[new_starts[:, None] + np.arange(width)]]
            new_ranks = np.full(new_tokens.shape, _NO_RANK, np.int32)
            new_ranks[:, :-1] = self._rank_of(new_tokens[:, :-1], new_tokens[:, 1:])
            piece_starts = np.append(piece_starts, new_starts)
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_idx = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_idx)), merge_idx] == _NO_RANK
            yield piece_starts[done], tokens[done]
            piece_starts, tokens, ranks, merge_idx = (
                arr[~done] for arr in (piece_starts, tokens, ranks, merge_idx)
            )

            rows, keep_mask = (
                np.arange(len(merge_idx)),
                np.arange(width) != merge_idx[:, None] + 1,
            )
            tokens[rows, merge_idx], ranks[rows, merge_idx] = (
                ranks[rows, merge_idx],
                _NO_RANK,
            )
            tokens, ranks = (
                arr[keep_mask].reshape(len(merge_idx), width - 1)
                for arr in (tokens, ranks)
            )
            for left in (merge_idx - 1, merge_idx):
                in_bounds = (left >= 0) & (left < width - 2)
                row, column = rows[in_bounds], left[in_bounds]
                ranks[row, column] = self._rank_of(
                    tokens[row, column], tokens[row, column + 1]
                )

    def _merge_one(self, piece: bytes) -> list[int]:
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        merge_heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start, end = starts[boundary], ends[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if ends.get(start) == boundary and ends.get(boundary) == end:
                del ends[boundary]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list or packed binary column into unsigned token ids and row offsets."""
    if pa.types.is_nested(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        return ids, lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(column)
    if (offsets % ID_DTYPE.itemsize).any():
        raise ValueError("Packed ids take four bytes each.")
    return data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize


class BytePairCodec:
    """A BPE tokenizer loaded from a rank file with one base64 token and its rank per line.

    There are no special tokens. Each input row produces one output row, and other columns pass
    through unless an output column has the same name. A null text or id list is treated as empty.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        fields = read_small_file(spark, ranks_path).split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Replace ``text`` with token ``ids`` and their starting byte ``offsets``.

        Decoding ``ids[i:j]`` returns the text's bytes starting at ``offsets[i]``. Both columns are
        arrays or, if ``packed``, a cheaper binary encoding of little-endian 32-bit integers.
        """
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, text_offsets = vocabulary.value.encode(texts)
            columns = ids, vocabulary.value.byte_offsets(ids, text_offsets)
            return [
                (to_binary if packed else to_lists)(c.view("<i4"), text_offsets)
                for c in columns
            ]

        data_type = "binary" if packed else "array<int>"
        return replace_column(
            docs, "text", encode, f"ids {data_type}, offsets {data_type}"
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``. Use this when the token ids are not needed."""
        vocabulary = self._vocabulary

        def count(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(np.diff(vocabulary.value.encode(texts)[1]))]

        return replace_column(docs, "text", count, "n_tokens bigint")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``ids`` (array or packed binary) with the ``decoded`` bytes.

        Null and out-of-vocabulary ids decode to the Unicode replacement character.
        """
        vocabulary = self._vocabulary

        def decode(ids: pa.Array) -> list[pa.Array]:
            return [vocabulary.value.decode(*_flatten_ids(ids))]

        return replace_column(encoded, "ids", decode, "decoded binary")
