"""Compact per-document word shingle sets for a similarity join.

A shingle unique to one document contributes to the set size but not to any intersection, so it is
only counted. Shingles that occur in exactly the same documents appear in the same intersections,
so they are merged into one *token* weighted by the number of shingles. Token ids sort by ascending
document frequency. The representation is exact except for hash collisions.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    to_lists,
)
from shopmart.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    TEXT_PER_SLICE,
    Buckets,
    bucket_count,
)
from shopmart.llm.corpus import estimate_word_count
from shopmart.llm.tasks import map_slices
from shopmart.llm.words import Words, hash_windows, mix64

SIGNATURE_WORDS = 16
# Shingles in at least this many documents would skew their bucket, so they are pre-counted.
COMMON_FROM = 50_000
# The threshold is raised on large corpora to cap the broadcast lookup at this size.
MAX_COMMON_SHINGLES = 1_000_000
_MIN_COUNT_PER_SLICE = 4

_SHINGLE_SET_SCHEMA = """
    doc_id bigint, size bigint, shared bigint, centrality double, tokens array<bigint>,
    weights array<int>, reaches array<bigint>, signature array<bigint>"""
# A token id stores a hash in this many low bits and the log document frequency in the high bits.
_HASH_BITS = 56
# Records are (key, doc id, weight). These sentinels are the weight of a shingle not yet counted
# and the key of the token whose weight is the set size.
_UNCOUNTED, _SIZE_TOKEN = -1, 0


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row indices."""
    words = Words.of(texts)
    hashes = words.hashes(lower=True)
    word_counts = words.counts
    doc_starts = words.firsts[:-1]
    shingle_counts = np.where(
        word_counts >= width, word_counts - width + 1, word_counts > 0
    )
    offsets = lengths_to_offsets(shingle_counts)
    keys = hash_windows(
        np.pad(hashes, (0, width)), concat_ranges(doc_starts, shingle_counts), width
    )
    for short_width in range(1, width):
        short_rows = np.flatnonzero(word_counts == short_width)
        keys[offsets[short_rows]] = hash_windows(
            hashes, doc_starts[short_rows], short_width
        )
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    rows = parent_indices(shingle_counts)
    distinct_idx = find_run_starts(keys, rows)
    return keys[distinct_idx], rows[distinct_idx]


def _tokens(hashes: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    log_freqs = (1 + 3 * np.log2(doc_freqs)).clip(max=127).astype(np.uint64)
    return log_freqs << _HASH_BITS | mix64(hashes) >> 64 - _HASH_BITS


def _find_common_shingles(texts: DataFrame, width: int, word_count: int) -> pd.Series:
    """Return token ids for shingles with a high document frequency, indexed by shingle hash."""

    def count_per_slice(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slices:
            keys, counts = np.unique(
                _hash_shingles(docs["text"], width)[0], return_counts=True
            )
            is_frequent = counts >= _MIN_COUNT_PER_SLICE
            yield pa.record_batch(
                {"key": keys[is_frequent].view("i8"), "documents": counts[is_frequent]}
            )

    schema = "key bigint, documents bigint"
    counts = map_slices(
        texts.select("text"), "text", count_per_slice, schema, TEXT_PER_SLICE
    )
    doc_freqs = counts.groupBy("key").agg(F.sum("documents").alias("documents"))
    # A text can have up to three times its estimated word count, which bounds the shingle count.
    min_doc_freq = max(COMMON_FROM, 3 * word_count // MAX_COMMON_SHINGLES)
    common = doc_freqs.where(F.col("documents") >= min_doc_freq).toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    return pd.Series(_tokens(keys, common["documents"].to_numpy()), keys)


def _partition_shingles(
    buckets: Buckets, width: int, common: Broadcast, slices: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition uncounted shingles by hash, and set sizes and common shingles by document id."""
    for docs in slices:
        keys, rows = _hash_shingles(docs["text"], width)
        ids = docs["doc_id"].to_numpy()
        sizes = np.bincount(rows, minlength=len(docs))
        weights = np.full(len(keys), _UNCOUNTED, np.int32)
        lookup_idx = common.value.index.get_indexer(keys)
        common_idx = np.flatnonzero(lookup_idx >= 0)
        keys[common_idx], weights[common_idx] = (
            common.value.to_numpy()[lookup_idx[common_idx]],
            1,
        )
        keys = np.append(keys, np.full(len(ids), _SIZE_TOKEN, np.uint64))
        ids = np.append(ids[rows], ids)
        weights = np.append(weights, sizes.astype(np.int32))
        partition_keys = np.where(weights == _UNCOUNTED, keys, ids.view(np.uint64))
        yield buckets.pack(buckets.of(partition_keys), keys, ids, weights)


def _count_shingles(buckets: Buckets, keys, ids, weights) -> pa.RecordBatch:
    """Merge a bucket's shared shingles into weighted tokens and repartition by document id."""
    shared_idx = np.flatnonzero(weights == _UNCOUNTED)
    shared_idx = shared_idx[pd.Index(keys[shared_idx]).duplicated(keep=False)]
    codes, shingles = pd.factorize(keys[shared_idx])
    doc_set_hashes = np.zeros(len(shingles), np.uint64)
    np.add.at(doc_set_hashes, codes, mix64(ids[shared_idx]))
    tokens = _tokens(doc_set_hashes, np.bincount(codes))
    # Assign each token's full weight to its first shingle; the others are dropped.
    shingle_weights = np.full(len(shingles), _UNCOUNTED)
    _, first_idx, counts = np.unique(tokens, return_index=True, return_counts=True)
    shingle_weights[first_idx] = counts
    keys[shared_idx], weights[shared_idx] = tokens[codes], shingle_weights[codes]
    output_idx = np.flatnonzero(weights != _UNCOUNTED)
    return buckets.pack(
        buckets.of(ids[output_idx]),
        keys[output_idx],
        ids[output_idx],
        weights[output_idx],
    )


def _compute_signatures(
    rows: np.ndarray, tokens: np.ndarray, weights: np.ndarray, n_rows: int
):
    """Compute a bitmap signature per row, in which each shared shingle flips one hashed bit."""
    bits = mix64(concat_ranges(tokens, weights)) % np.uint64(64 * SIGNATURE_WORDS)
    word_idx = np.repeat(rows, weights) * SIGNATURE_WORDS + (bits >> 6).astype(np.int64)
    bitmaps = np.zeros(n_rows * SIGNATURE_WORDS, np.uint64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (bits & 63))
    return bitmaps.view(np.int64)


def _assemble_sets(threshold: Fraction, tokens, ids, weights) -> pa.RecordBatch:
    """Aggregate a bucket's token records into one row per document."""
    order = np.lexsort([tokens, ids])
    run_starts = find_run_starts(ids[order], tokens[order])
    weights = np.add.reduceat(weights[order], run_starts, dtype=np.int64)
    tokens = tokens[order[run_starts]].view(np.int64)
    ids = ids[order[run_starts]]
    is_size = tokens == _SIZE_TOKEN
    ids, sizes = ids[is_size], weights[is_size]
    rows = (is_size.cumsum() - 1)[~is_size]
    tokens = tokens[~is_size]
    weights = weights[~is_size]

    doc_offsets = np.searchsorted(rows, np.arange(len(ids) + 1))
    cum_weights = lengths_to_offsets(weights)
    suffix_weights = cum_weights[doc_offsets[1:]][rows] - cum_weights[:-1]
    numerator, denominator = threshold.as_integer_ratio()
    max_match_sizes = (
        suffix_weights * (denominator + numerator) // numerator - sizes[rows]
    )
    in_prefix = max_match_sizes * denominator >= sizes[rows] * numerator
    prefix_lengths = np.bincount(rows[in_prefix], minlength=len(ids))
    is_candidate = prefix_lengths > 0
    token_mask = is_candidate[rows]
    rows = rows[token_mask]
    tokens = tokens[token_mask]
    weights = weights[token_mask]
    offsets = lengths_to_offsets(np.diff(doc_offsets) * is_candidate)
    signatures = _compute_signatures(
        (is_candidate.cumsum() - 1)[rows], tokens, weights, is_candidate.sum()
    )
    log_freq_sums = np.bincount(rows, weights * (tokens >> _HASH_BITS), len(ids))
    return pa.record_batch(
        {
            "doc_id": ids,
            "size": sizes,
            "shared": np.diff(cum_weights[doc_offsets]),
            "centrality": log_freq_sums / np.sqrt(sizes.clip(1)),
            "tokens": to_lists(tokens, offsets),
            "weights": to_lists(weights.astype(np.int32), offsets),
            "reaches": to_lists(
                max_match_sizes[in_prefix], lengths_to_offsets(prefix_lengths)
            ),
            "signature": to_lists(
                signatures, lengths_to_offsets(is_candidate * SIGNATURE_WORDS)
            ),
        }
    )


def shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build the compact shingle set of each text. ``doc_id`` must be unique.

    * ``size`` is the number of distinct shingles; ``shared`` counts those also in other texts.
    * ``tokens``, in ascending order, and their ``weights`` represent the shared shingles.
    * ``reaches`` has one entry per prefix token, i.e. a token that can be the first in common with
      a set that is at least ``threshold`` similar. The entry is the maximum size of such a set.
    * ``signature`` is a bitmap of the shared shingles. The Hamming distance between two signatures
      is a lower bound on the number of shared shingles in which the sets differ.
    * ``centrality`` is highest for the most representative text in a cluster of near-duplicates.

    The arrays are empty for texts with too few shared shingles to meet the threshold.
    """
    spark = texts.sparkSession
    word_count = estimate_word_count(texts)
    buckets = Buckets(bucket_count(spark, word_count), ["u8", "i8", "i4"])
    common = spark.sparkContext.broadcast(
        _find_common_shingles(texts, width, word_count)
    )
    partition_fn = partial(_partition_shingles, buckets, width, common)
    shingles = map_slices(
        texts, "text", partition_fn, PACKED_RECORDS_SCHEMA, TEXT_PER_SLICE
    )
    tokens = buckets.apply(
        shingles, partial(_count_shingles, buckets), PACKED_RECORDS_SCHEMA
    )
    return buckets.apply(
        tokens, partial(_assemble_sets, threshold), _SHINGLE_SET_SCHEMA
    )
