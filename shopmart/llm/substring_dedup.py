"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted onto residues in
the set by the same offset of less than one period (Burkhardt and Kärkkäinen, 2003). Only the short
*anchors* starting at these positions are hashed across the corpus, yet any two equal windows
contain an anchor at the same offset. Each duplicated anchor is then extended to the full windows
around it, which are bucketed by one hash and compared by a second, 64-bit hash. Neither step
generates pairs, so the cost per occurrence is the same even for a passage in a million documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    to_binary,
    to_lists,
)
from shopmart.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    TEXT_PER_SLICE,
    Buckets,
    bucket_count,
)
from shopmart.llm.corpus import (
    columns_except,
    estimate_word_count,
    deduplicate_by_id,
    text_or_empty,
)
from shopmart.llm.tasks import map_slices
from shopmart.llm.words import Words, hash_windows, mix64

# Perfect difference sets keyed by period: each nonzero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would produce too many false positives.
_MIN_ANCHOR_LENGTH = 8
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OUTPUT_SCHEMA = f"text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}"


@dataclass(frozen=True)
class _Search:
    """Executor-side steps of the duplicate search for a given window size."""

    window: int
    period: int
    # Records of (key, doc id, word position, known-duplicate flag).
    occurrences: Buckets
    # Records of (doc id, word position).
    repeats: Buckets

    @classmethod
    def plan(cls, window: int, buckets: int) -> "_Search":
        period = max(
            p
            for p in DIFFERENCE_COVERS
            if p == 1 or window - p + 1 >= _MIN_ANCHOR_LENGTH
        )
        occurrences = Buckets(buckets, ["u8", "i8", "i4", "?"])
        return cls(window, period, occurrences, Buckets(buckets, ["i8", "i4"]))

    def anchors(self, slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield anchor occurrences for each document with at least ``window`` words."""
        anchor_width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for docs in slices:
            words = Words.of(docs["text"])
            n_starts = np.where(
                words.counts >= self.window, words.counts - anchor_width + 1, 0
            )
            starts = concat_ranges(0, n_starts)
            anchor_idx = np.flatnonzero(in_cover[starts % self.period])
            rows = parent_indices(n_starts)[anchor_idx]
            starts = starts[anchor_idx]
            keys = hash_windows(
                words.hashes(), words.firsts[rows] + starts, anchor_width
            )
            codes = pd.factorize(keys)[0]
            doc_ids = docs["doc_id"].to_numpy()[rows]
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            known = np.bincount(codes)[codes] > 1
            # 32 hash bits suffice within a bucket: a false positive only costs an extra extension.
            yield self._send(keys, keys >> 32, doc_ids, starts, is_first, known)

    def extensions(self, slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield occurrences of the windows that start within each document's ``spans``."""
        for docs in slices:
            docs = docs.filter(docs["spans"].is_valid())
            words = Words.of(docs["text"])
            rows, span_starts, span_ends = _flatten_spans(docs["spans"])
            lengths = (
                np.minimum(span_ends, words.counts[rows] - self.window + 1)
                - span_starts
            ).clip(0)
            rows = np.repeat(rows, lengths)
            starts = concat_ranges(span_starts, lengths)
            hashes = words.hashes()
            positions = words.firsts[rows] + starts
            half_width = self.window // 2
            left_hashes = hash_windows(hashes, positions, half_width)
            right_hashes = hash_windows(
                hashes, positions + half_width, self.window - half_width
            )
            keys = mix64(left_hashes) ^ right_hashes
            doc_ids = docs["doc_id"].to_numpy()[rows]
            known = pd.Index(keys).duplicated(keep="first")
            yield self._send(
                left_hashes + right_hashes, keys, doc_ids, starts, ~known, known
            )

    def _send(
        self, partition_keys, keys, doc_ids, starts, is_first, known
    ) -> pa.RecordBatch:
        """Route only a slice's first occurrence of each key to the key's bucket, to avoid skew.

        Duplicates already ``known`` within the slice are partitioned by document id instead.
        """
        first_idx = np.flatnonzero(is_first)
        known = np.flatnonzero(known)
        output_idx = np.concatenate([first_idx, known])
        partition_keys = np.concatenate(
            [partition_keys[first_idx], doc_ids[known].view(np.uint64)]
        )
        columns = (
            keys[output_idx],
            doc_ids[output_idx],
            starts[output_idx],
            np.arange(len(output_idx)) >= len(first_idx),
        )
        columns[0][len(first_idx) :] = 0
        return self.occurrences.pack(self.occurrences.of(partition_keys), *columns)

    def match(self, keep_first: bool, keys, doc_ids, starts, known) -> pa.RecordBatch:
        """Find the duplicate occurrences in one bucket."""
        unknown_idx = np.flatnonzero(~known)
        matched_idx = unknown_idx[pd.Index(keys[unknown_idx]).duplicated(keep=False)]
        if keep_first:
            matched_idx = matched_idx[
                np.lexsort([starts[matched_idx], doc_ids[matched_idx]])
            ]
            matched_idx = matched_idx[
                pd.Index(keys[matched_idx]).duplicated(keep="first")
            ]
        dup_idx = np.concatenate([matched_idx, np.flatnonzero(known)])
        return self.repeats.pack(
            self.repeats.of(doc_ids[dup_idx]), doc_ids[dup_idx], starts[dup_idx]
        )


def settle_repeats(
    buckets, keys, doc_ids, starts, known
) -> tuple[np.ndarray, np.ndarray]:
    """Leave each key's two earliest occurrences for its bucket and mark the rest as duplicates."""
    candidates = np.flatnonzero(~known)
    candidates = candidates[pd.Index(keys[candidates]).duplicated(keep=False)]
    candidates = candidates[
        np.lexsort([column[candidates] for column in (starts, doc_ids, keys, buckets)])
    ]
    earlier, later = candidates[:-2], candidates[2:]
    dup_idx = later[
        (keys[earlier] == keys[later]) & (buckets[earlier] == buckets[later])
    ]
    known[dup_idx] = True
    return dup_idx, doc_ids[dup_idx]


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    rows = parent_indices(pc.list_value_length(spans).fill_null(0).to_numpy())
    return rows, *(
        bounds.to_numpy().astype(np.int64) for bounds in spans.flatten().flatten()
    )


def _to_spans(
    span_starts: np.ndarray, span_ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    bounds = [pa.array(span_starts, pa.int32()), pa.array(span_ends, pa.int32())]
    return to_lists(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def _merge_spans(
    before: int, after: int, doc_ids: np.ndarray, at: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans ``[at - before, at + after)`` within each document."""
    codes, unique_ids = pd.factorize(doc_ids)
    positions = np.sort(codes << 32 | at)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-(1 << 32)) > before + after)
    first = positions[run_starts]
    last = positions[np.append(run_starts[1:], len(positions)) - 1]
    span_starts = (first.astype(np.int32) - before).clip(0)
    span_ends = last.astype(np.int32) + after
    spans = _to_spans(
        span_starts, span_ends, np.append(find_run_starts(first >> 32), len(first))
    )
    return pa.record_batch([unique_ids, spans], ["doc_id", "spans"])


def _remove_spans(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span and its trailing whitespace (leading whitespace if it ends the text)."""
    for docs in slices:
        words = Words.of(docs["text"])
        rows, span_starts, span_ends = _flatten_spans(docs["spans"])
        doc_starts = words.firsts[rows]
        is_suffix = span_ends == words.counts[rows]
        prev_word_ends = np.where(
            span_starts > 0,
            words.ends[doc_starts + span_starts - 1],
            words.offsets[rows],
        )
        next_word_starts = words.starts.take(doc_starts + span_ends, mode="clip")
        byte_starts = np.where(
            is_suffix, prev_word_ends, words.starts[doc_starts + span_starts]
        )
        byte_ends = np.where(is_suffix, words.offsets[rows + 1], next_word_starts)
        run_lengths = np.diff(
            np.stack([byte_starts, byte_ends], 1).ravel(),
            prepend=0,
            append=len(words.data),
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
        texts = to_binary(
            retained_bytes,
            words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "row": docs["row"],
                "text": texts.cast(pa.string(), safe=False),
                "n_words": words.counts,
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed": _to_spans(span_starts, span_ends, span_offsets),
            }
        )


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position, and are matched against the
    original input. Words are split on ASCII whitespace and compared without normalization.

    Returns the input columns with the remaining ``text`` (formatting preserved), plus ``n_words``,
    ``n_removed`` and ``removed``, the half-open spans of removed word positions. These overwrite
    columns of the same name. Null texts become empty, and texts shorter than the window are
    unchanged. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    docs = deduplicate_by_id(docs)
    output_schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    search = _Search.plan(
        window, bucket_count(docs.sparkSession, estimate_word_count(docs) // 3)
    )
    passthrough = F.struct(*columns_except(docs, output_schema.names)).alias("row")
    # All three passes reuse this single shuffle of the text.
    texts = docs.select("doc_id", text_or_empty(), passthrough).repartition("doc_id")

    def with_spans(
        df: DataFrame, find_occurrences, keep_first: bool, before: int, after: int
    ):
        # Sort so that a slice's first occurrence is its earliest and task retries slice identically.
        df = df.sortWithinPartitions("doc_id")
        occurrences = map_slices(
            df, "text", find_occurrences, PACKED_RECORDS_SCHEMA, TEXT_PER_SLICE
        )
        match = partial(search.match, keep_first)
        merge = partial(_merge_spans, before, after)
        duplicates = search.occurrences.apply(
            occurrences, match, PACKED_RECORDS_SCHEMA, settle_repeats
        )
        spans = search.repeats.apply(
            duplicates, merge, f"doc_id bigint, spans {_SPANS_TYPE}"
        )
        return texts.join(spans, "doc_id", "left")

    candidates = with_spans(
        texts, search.anchors, False, before=search.period - 1, after=1
    )
    annotated = with_spans(candidates, search.extensions, True, before=0, after=window)
    deduplicated = map_slices(
        annotated,
        "text",
        _remove_spans,
        StructType([texts.schema["row"], *output_schema.fields]),
    )
    return deduplicated.select("row.*", *output_schema.names)
