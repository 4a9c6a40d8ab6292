"""Tests for exact deduplication by length, prefix and full hash."""

import pytest

from shopmart.llm.exact_dedup import find_exact_duplicates
from tests.comparing import assert_rows
from tests.llm.brute_force import with_conflicting_columns


@pytest.mark.parametrize("as_if_large", [False, True])
def test_duplicate_matching_ignores_only_ascii_case(docs_of, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr("shopmart.llm.exact_dedup.BITMAP_WORDS", 1)
        monkeypatch.setattr("shopmart.operators.joins.BROADCAST_ROWS", 0)
        monkeypatch.setattr("shopmart.operators.skew.MIN_ROWS_PER_SALT", 2)
    long_prefix = "word " * 200_000
    groups = [
        {1: "Hello", 5: "hELLO", 3: "hello"},
        {2: "hello "},
        {4: "Émile"},
        {6: "émile"},
        {7: None, 8: ""},
        {9: long_prefix + "a", 11: long_prefix.upper() + "A"},
        {10: long_prefix + "b"},
        {-1: "jello"},
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for group in groups
        for doc_id in group
    ]
    assert_rows(
        find_exact_duplicates(
            docs_of(row for group in groups for row in group.items())
        ),
        expected,
    )


def test_counts_duplicate_ids_once_and_ignores_extra_columns(docs_of):
    docs = docs_of([(1, "a"), (1, "a"), (2, "A"), (None, "a"), (3, "a"), (3, "b")])
    result = find_exact_duplicates(
        with_conflicting_columns(docs, "length", "digest", "kept", "count")
    )
    assert_rows(result, [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)])


def test_empty_input_returns_no_rows(docs_of):
    assert find_exact_duplicates(docs_of([])).collect() == []
