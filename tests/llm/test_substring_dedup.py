"""Tests for substring deduplication against a brute-force reference, using synthetic texts."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shopmart.llm.buckets import PACKED_RECORDS_SCHEMA, Buckets
from shopmart.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_duplicate_substrings,
    settle_repeats,
)
from shopmart.llm.tasks import prepare_workers
from tests.comparing import assert_rows
from tests.llm.brute_force import (
    remove_duplicate_spans,
    generate_words,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 20, 50])
def test_duplicate_window_removal_matches_brute_force(
    docs_of, monkeypatch, many_tasks, window
):
    monkeypatch.setattr("shopmart.llm.buckets.RECORDS_PER_BUCKET", 5000)
    rng = random.Random(window)
    texts = [None, "", " \n", "la " * 500, " ".join(generate_words(0, 90_000))]
    for shift in range(64):
        for length in (window - 1, window, window + 7):
            passage = generate_words(rng.getrandbits(32), length)
            for offset in (shift, rng.randrange(64)):
                padding = generate_words(rng.getrandbits(32), offset + rng.randrange(3))
                texts.append(" ".join(padding[:offset] + passage + padding[offset:]))
    texts += [
        " ".join(rng.choices("aaaaaaab", k=rng.randrange(200))) for _ in range(100)
    ]
    texts += [" ".join(generate_words(1, 70))] * 200 + [texts[4][-3000:]]
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    expected = remove_duplicate_spans(texts, window)
    rows = remove_duplicate_substrings(docs_of(texts.items()), window).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


def test_multi_stage_shuffle_preserves_results(docs_of, monkeypatch):
    monkeypatch.setattr(
        "shopmart.llm.substring_dedup.Buckets", partial(Buckets, fan_out=2)
    )
    monkeypatch.setattr("shopmart.llm.substring_dedup.bucket_count", lambda *_: 3)
    monkeypatch.setattr("shopmart.llm.substring_dedup.TEXT_PER_SLICE", 1)
    texts = {
        n: " ".join(
            [*generate_words(n, n % 17), *generate_words(1000 + n % 4, 20 + n % 3)]
        )
        for n in range(200)
    }
    rows = remove_duplicate_substrings(docs_of(texts.items())).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == remove_duplicate_spans(texts, 20)


def test_hot_key_does_not_cause_bucket_skew(spark):
    buckets = Buckets(36, ["u8", "i8", "i4", "?"], fan_out=6)

    def emit_hot_key_records(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            zero = np.zeros(1, int)
            yield from (
                buckets.pack(zero, zero, doc_id, zero, zero) for doc_id in ids[:, None]
            )

    def summarize_bucket(keys, doc_ids, starts, is_known_duplicate):
        unresolved_ids = pa.array(
            [sorted(doc_ids[~is_known_duplicate].tolist())], pa.list_(pa.int64())
        )
        return pa.record_batch({"records": [len(keys)], "undecided": unresolved_ids})

    prepare_workers(spark)
    packed_df = spark.range(0, 1200, 1, 4).mapInArrow(
        emit_hot_key_records, PACKED_RECORDS_SCHEMA
    )
    schema = "records long, undecided array<long>"
    bucket_sizes, unresolved_ids = zip(
        *buckets.apply(packed_df, summarize_bucket, schema, settle_repeats).collect()
    )
    assert sum(bucket_sizes) == 1200 and max(bucket_sizes) < 300
    assert [doc_ids[:2] for doc_ids in unresolved_ids if doc_ids] == [[0, 1]]


def test_preserves_remaining_whitespace_and_extra_columns(docs_of):
    rows = [
        (1, " a b\tc\n"),
        (1, " a b\tc\n"),
        (2, "x\na  b c y\n"),
        (3, "z\n\na b c\n"),
    ]
    rows += [(4, "A b c"), (5, " a b c "), (6, None), (None, "x a b")]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_of(rows), "spans", "row", "n_words"), window=3
    )
    assert deduped_df.columns[:4] == ["doc_id", "spans", "row", "odd.name"]
    assert_rows(
        deduped_df.where("row = 'clutter'").select("doc_id", "text", "n_words"),
        [
            (1, " a b\tc\n", 3),
            (2, "x\ny\n", 5),
            (3, "z", 4),
            (4, "A b c", 3),
            (5, "", 3),
            (6, "", 0),
        ],
    )


def test_empty_input_returns_no_rows(docs_of):
    assert remove_duplicate_substrings(docs_of([])).collect() == []
