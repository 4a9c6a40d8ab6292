"""Tests for the Jaccard similarity join against a brute-force reference, using synthetic texts."""

import random

import pytest

from shopmart.llm.jaccard_join import JaccardJoin
from tests.comparing import assert_rows
from tests.llm.brute_force import (
    components,
    generate_words,
    shingles,
    find_similar_pairs,
    with_conflicting_columns,
)


def _apply_random_edits(words: list[str], rng: random.Random, num_edits: int) -> str:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words[rng.randrange(4) :])


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build a corpus with near-threshold clusters, a long chain, shared passages and varied lengths."""
    rng = random.Random(1)
    chain_words = generate_words(2, 300)
    long_doc_words = generate_words(3, 30_000)
    texts = [None, "", " ", "one two", "ONE\ttwo ", "one two three", "É", "é"]
    texts += ["la " * 50, "la " * 5]
    for seed, size in enumerate([2, 3, 5, 10, 30, 150], 10):
        texts += [
            _apply_random_edits(generate_words(seed, 80), rng, rng.randrange(5))
            for _ in range(size)
        ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 6)]
    texts += [
        " ".join(generate_words(4, 40) + generate_words(seed, rng.randrange(15)))
        for seed in range(100, 160)
    ]
    texts += [" ".join(generate_words(5, length)) for length in (33, 34, 44)]
    texts += [
        " ".join(long_doc_words),
        _apply_random_edits(long_doc_words, rng, 600),
        _apply_random_edits(long_doc_words, rng, 1500),
    ]
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("shopmart.llm.buckets.RECORDS_PER_BUCKET", 20_000)
    monkeypatch.setattr("shopmart.llm.shingle_sets.COMMON_FROM", 40)
    monkeypatch.setattr("shopmart.llm.jaccard_join.BLOCK_SIDE", 16)


def test_connected_components_match_brute_force(docs_of, texts, as_if_large):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = components(shingle_sets, find_similar_pairs(shingle_sets))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows(JaccardJoin(docs_of(texts.items())).components(), expected)


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.75"), (2, "0.9")])
def test_finds_all_similar_pairs_of_distinct_sets(
    docs_of, texts, as_if_large, width, threshold
):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    canonical_ids = {
        shingle_sets[doc_id] or doc_id: doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
    }
    expected_pairs = find_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, threshold
    )
    join = JaccardJoin(docs_of(texts.items()), width, float(threshold))
    assert_rows(
        join.copies(),
        [
            (doc_id, len(shingle_set), canonical_ids[shingle_set or doc_id])
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )
    assert_rows(
        join.pairs(), [(*pair, jaccard) for pair, jaccard in expected_pairs.items()]
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(docs_of, monkeypatch):
    original_verified = JaccardJoin._verified
    pair_counts = []

    def spy_verified(join, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    words = generate_words(6, 120)
    near_duplicates = [
        (n, " ".join([*words[: n % 120], f"own{n}", *words[n % 120 :]]))
        for n in range(2000)
    ]
    assert {
        row.component_id
        for row in JaccardJoin(docs_of(near_duplicates)).components().collect()
    } == {0}
    assert sum(pair_counts) < 5 * len(near_duplicates)


def test_deduplicates_rows_and_ignores_extra_columns(docs_of):
    docs_df = docs_of([(2, "a b"), (2, "a b"), (3, "A B"), (None, "a b"), (4, None)])
    join = JaccardJoin(
        with_conflicting_columns(docs_df, "size", "group", "component_id")
    )
    assert_rows(join.components(), [(2, 1, 2), (3, 1, 2), (4, 0, 4)])


def test_empty_input_returns_no_components(docs_of):
    assert JaccardJoin(docs_of([])).components().collect() == []
