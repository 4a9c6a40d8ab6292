"""A token id cache, so that each word is encoded roughly once per worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopmart.llm.arrays import flatten_bytes
from shopmart.llm.words import hash_spans

ID_DTYPE = np.dtype("<u4")
_BYTES_PER_SLOT = 8


class PieceCache:
    """Caches the results of ``encode``, which maps a binary column of pieces to packed token ids.

    A hash table indexes the cached pieces, and hits are verified by comparing bytes. Above
    ``max_bytes``, the newer half of the cache is evicted, since frequent pieces tend to come first.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        # Entry 0 is the empty piece, a sentinel that all unused slots point to.
        self._pieces = self._ids = pa.array([b""])
        self._slots = np.zeros(max_bytes // _BYTES_PER_SLOT, np.int32)

    def ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offset into them."""
        dict_array = pieces.dictionary_encode()
        data, offsets = flatten_bytes(dict_array.dictionary)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(entries), dict_array.dictionary)
        )
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        self._slots[slots[misses]] = entries[misses]
        new_pieces = dict_array.dictionary.take(misses)
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, new_pieces]),
            pa.concat_arrays([self._ids, self._encode(new_pieces)]),
        )
        id_bytes, offsets = flatten_bytes(
            self._ids.take(entries).take(dict_array.indices)
        )
        while (
            self._pieces.nbytes + self._ids.nbytes > self._max_bytes
            and len(self._ids) > 1
        ):
            midpoint = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:midpoint], self._ids[:midpoint]
            self._slots[self._slots >= midpoint] = 0
        return id_bytes.view(ID_DTYPE), offsets // ID_DTYPE.itemsize
