"""Brute-force reference implementations of the text operators, and synthetic data helpers."""

import base64
import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdéfghijklmnop", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column with a dotted name, and a dummy column for each name that might collide."""
    dummy_columns = {name: F.lit("clutter") for name in names}
    return df.withColumns(
        {**dummy_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def remove_duplicate_spans(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a previously seen n-gram."""
    seen, words_by_doc = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return words_by_doc


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: str = "0.75"
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every pair of IDs at or above the threshold."""
    similarities = {}
    min_similarity = Fraction(threshold)
    for a, b in combinations(sorted(sets), 2):
        if intersection_size := len(sets[a] & sets[b]):
            union_size = len(sets[a]) + len(sets[b]) - intersection_size
            if (
                intersection_size * min_similarity.denominator
                >= union_size * min_similarity.numerator
            ):
                similarities[a, b] = intersection_size / union_size
    return similarities


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def read_ranks(path: Path) -> dict[bytes, int]:
    lines = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
