"""Tests for best-fit bin packing with source and cluster constraints."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from shopmart.llm.packing import pack_best_fit, pack_token_ids, pack_sequences
from tests.comparing import assert_rows
from tests.llm.brute_force import with_conflicting_columns

SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(-1, 2), st.integers(-1, 5)),
        min_size=1,
    )
)
def test_assigns_each_piece_to_fullest_compatible_bin(pieces):
    bins, expected = [], []
    for size, source, cluster in pieces:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= 12
            and (source < 0 or sum(item[1] == source for item in bin_items) < 2)
            and (cluster < 0 or all(item[2] != cluster for item in bin_items))
        ]
        negated_load, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_load))
    assert pack_best_fit(*zip(*pieces), capacity=12, per_source=2) == expected


def test_packs_each_token_once_with_high_bin_utilization(spark, monkeypatch):
    monkeypatch.setattr("shopmart.llm.packing.PIECES_PER_SHARD", 1000)
    rng = random.Random(0)
    docs = {
        n: (
            n,
            int(rng.lognormvariate(6.5, 1)) + 1,
            f"s{n % 20 if n % 3 else 0}",
            n % 10 and n,
        )
        for n in range(3000)
    }
    docs_df = spark.createDataFrame(list(docs.values()), SCHEMA)
    placements = pack_sequences(docs_df).collect()
    bins = defaultdict(list)
    tokens_per_doc = Counter()
    for row in sorted(placements, key=lambda row: row.piece):
        assert row.piece_start == tokens_per_doc[row.doc_id] == 2048 * row.piece
        tokens_per_doc[row.doc_id] += row.n_tokens
        bins[row.bin_id].append((row.bin_offset, row.n_tokens, *docs[row.doc_id][2:]))
    assert tokens_per_doc == {doc_id: doc[1] for doc_id, doc in docs.items()}
    for bin_items in bins.values():
        offsets, sizes, sources, clusters = zip(*sorted(bin_items))
        assert list(offsets) == [sum(sizes[:i]) for i in range(len(sizes))]
        assert sum(sizes) <= 2048
        assert max(Counter(sources).values()) <= 2 and len(set(clusters)) == len(
            clusters
        )
    assert tokens_per_doc.total() / (2048 * len(bins)) > 0.98
    assert_rows(pack_sequences(docs_df.repartition(3)), placements)


def test_handles_nulls_duplicates_and_empty_or_oversized_documents(spark):
    rows = [
        (1, 4, None, None),
        (1, 4, None, None),
        (2, 4, None, None),
        (None, 1, "a", 1),
    ]
    rows += [(3, None, "a", 1), (4, 0, "a", 1), (5, 12, "a", 1), (6, 1, "b", 1)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "piece", "shard", "bin_id"
    )
    expected = [
        (5, 0, 0, 10, 0, 0),
        (1, 0, 0, 4, 1, 0),
        (2, 0, 0, 4, 1, 4),
        (5, 1, 10, 2, 1, 8),
    ]
    expected += [(6, 0, 0, 1, 2, 0), (3, 0, 0, 0, None, None), (4, 0, 0, 0, None, None)]
    assert_rows(pack_sequences(docs_df, capacity=10, per_source=1), expected)
    assert_rows(pack_sequences(docs_df.where("doc_id = 4")), expected[-1:])
    assert pack_sequences(docs_df.limit(0)).collect() == []


def test_packed_sequences_concatenate_piece_token_ids(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6], "a", 1), (2, [7, 8], "b", 1), (3, [9], "c", None)]
    rows += [rows[-1], (4, [], "a", 2), (5, None, None, None), (None, [10], "a", 3)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, source string, cluster long"
    )
    docs_df = with_conflicting_columns(docs_df, "n_tokens", "held", "piece")
    assert sorted(pack_token_ids(docs_df, capacity=4).collect()) == [
        (0, [1, 2, 3, 4], [1], [0]),
        (1, [5, 6, 9], [1, 3], [0, 2]),
        (2, [7, 8], [2], [0]),
    ]
    assert pack_token_ids(docs_df.limit(0)).collect() == []
