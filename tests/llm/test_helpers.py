"""Tests for shared helpers: word splitting, ID deduplication, sampling and bucketed shuffles."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmart.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    RECORDS_PER_BUCKET,
    Buckets,
    bucket_count,
)
from shopmart.llm.corpus import bounded_sample, deduplicate_by_id
from shopmart.llm.tasks import map_slices, prepare_workers
from shopmart.llm.words import Words
from tests.comparing import assert_rows
from tests.llm.brute_force import with_conflicting_columns, split_words


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\r\x08\x0e\xa0\0")))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_deduplicate_by_id_keeps_one_row_per_id(docs_of):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    deduplicated = deduplicate_by_id(
        with_conflicting_columns(docs_of(rows), "row", "count")
    )
    assert deduplicated.columns == ["doc_id", "text", "row", "count", "odd.name"]
    assert_rows(deduplicated.select("doc_id", "text"), [(1, "b"), (2, None), (3, "d")])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 100, 5000) for n in (1, 7)
    )
    assert single_partition.count() == 100
    assert_rows(single_partition, multi_partition)


def test_slices_respect_byte_limit_without_splitting_rows(docs_of):
    def count_rows(slices):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in slices)

    docs = docs_of(enumerate(["x" * 5000, *["x" * 436] * 6])).coalesce(1)
    sizes = [
        row.rows
        for row in map_slices(docs, "text", count_rows, "rows long", 1000).collect()
    ]
    assert sizes == [1, 2, 2, 2]


@pytest.mark.parametrize("fan_out", [3, 64])
def test_each_bucket_receives_all_its_records_regardless_of_fan_out(spark, fan_out):
    buckets = Buckets(20, ["i8", "i4"], fan_out)

    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield buckets.pack(ids % 20, -ids, ids)

    def aggregate_bucket(negated_ids, ids):
        return pa.record_batch(
            {"least": [int(ids.min())], "total": [int(negated_ids.sum())]}
        )

    prepare_workers(spark)
    packed_records = spark.range(0, 2000, 1, 4).mapInArrow(
        pack_batches, PACKED_RECORDS_SCHEMA
    )
    expected = [(min_id, -sum(range(min_id, 2000, 20))) for min_id in range(20)]
    assert_rows(
        buckets.apply(packed_records, aggregate_bucket, "least long, total long"),
        expected,
    )


@pytest.mark.parametrize("records", [0, 50_000, 10**8, 10**13])
def test_bucket_count_bounds_records_per_bucket(spark, records):
    assert records / bucket_count(spark, records) <= RECORDS_PER_BUCKET
