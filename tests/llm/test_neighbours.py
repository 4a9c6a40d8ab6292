"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math
from types import SimpleNamespace

import numpy as np
import pytest

from shopmart.llm.multiprobe import LshConfig, HashTables, tune
from shopmart.llm.neighbours import VectorIndex
from tests.comparing import assert_rows
from tests.inspecting import rows_shuffled
from tests.llm.brute_force import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_tuned_lsh_prunes_clustered_data_and_more_probes_add_candidates():
    rng = np.random.default_rng(0)
    unit_vectors = _normalize_vectors(
        np.tile(rng.normal(size=(200, 32)), (20, 1)) + rng.normal(0, 0.2, (4000, 32))
    )
    candidate_iter = HashTables(tune(unit_vectors, k=5, recall=0.95), 32).candidates(
        unit_vectors, unit_vectors[-100:]
    )
    candidates = list(candidate_iter)
    true_neighbours = np.argsort(-unit_vectors[-100:] @ unit_vectors.T)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(true_neighbours, candidates)
            ]
        )
        >= 0.9
    )
    assert np.mean(list(map(len, candidates))) < len(unit_vectors) / 10
    low_probe_candidates, high_probe_candidates = (
        set(
            next(
                HashTables(LshConfig(width=1.5, probes=probes), 32).candidates(
                    unit_vectors, unit_vectors[:1]
                )
            )
        )
        for probes in (24, 1000)
    )
    assert 0 in low_probe_candidates and low_probe_candidates < high_probe_candidates


def test_maintains_recall_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("shopmart.llm.neighbours.NUMBERS_PER_TASK", 50_000)
    vectors = np.random.default_rng(1).normal(size=(1800, 32))
    vectors[1::3] = vectors[1]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = VectorIndex(vectors_df)
    queries_df = vectors_df.where("vec_id % 2 = 0")
    similarities = _normalize_vectors(vectors) @ _normalize_vectors(vectors).T
    np.fill_diagonal(similarities, -2)
    true_neighbours = np.argsort(-similarities.round(12), kind="stable")[:, :5]
    rows = sorted(index.search(queries_df).collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 1800, 2) for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row[0], row[2]] for row in rows], 1e-12
    )
    recall = np.mean([row.vec_id in true_neighbours[row.query_id] for row in rows])
    assert recall >= 0.95
    assert index.measure_recall(queries_df) == pytest.approx(recall)


def test_bucketed_search_reduces_shuffle_without_changing_results(spark, monkeypatch):
    rng = np.random.default_rng(2)
    lsh_config = LshConfig(tables=2, width=1.5, probes=4)
    vectors = np.tile(rng.normal(size=(100, 16)), (30, 1)) + rng.normal(
        0, 0.02, (3000, 16)
    )
    vectors[1::3] = vectors[1]
    rows = [
        *enumerate(vectors.tolist()),
        (-1, [1.0, 2.0]),
        (-2, [2.0, 1.0]),
        (-3, None),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr("shopmart.llm.neighbours.NUMBERS_PER_TASK", 8000)
    index, results = VectorIndex(vectors_df), []

    def search():
        results.append(index.search(vectors_df, hashing=lsh_config))
        return results[-1]

    bucketed_shuffle_rows = rows_shuffled(spark, search)
    infinite_cost_plan = SimpleNamespace(rows_shuffled=math.inf)
    monkeypatch.setattr(
        "shopmart.llm.neighbours._meeting_in_buckets", lambda *_: infinite_cost_plan
    )
    baseline_shuffle_rows = rows_shuffled(spark, search)
    assert bucketed_shuffle_rows < 0.75 * baseline_shuffle_rows
    assert sorted(results[0].collect()) == sorted(results[1].collect())


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
    ]
    rows += [(10, [math.inf, 1.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "length", "shard", "score", "rank"
    )
    result_df = VectorIndex(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows(result_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -1.0)])
    assert VectorIndex(vectors_df.limit(0)).search(vectors_df).collect() == []
    assert VectorIndex(vectors_df).search(vectors_df.limit(0)).collect() == []
