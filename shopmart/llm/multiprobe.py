"""Multiprobe locality-sensitive hashing (LSH) of unit vectors, with parameter tuning.

Each table hashes a vector by quantizing several p-stable (Gaussian) projections into slots (Datar
et al., 2004). A near neighbour outside the query's bucket most likely lies just across the slot
boundaries closest to the query, so those buckets are probed next (Lv et al., 2007).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from shopmart.llm.arrays import concat_ranges

_PERTURBATIONS_PER_TABLE = 256
QUERY_BATCH_SIZE = 64
NUM_TUNING_QUERIES = 200
# Bucket keys are sums of slot indices times multipliers. This bound keeps them exact in float64.
_KEY_MULTIPLIER_BOUND = 1 << 36


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: table count, projections per table, slot width and total probes per query."""

    tables: int = 24
    projections: int = 8
    width: float = 3.0
    probes: int = 512
    seed: int = 0


@cache
def _build_perturbation_sets(projections: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected scores, as rows of a 0/1 matrix.

    A set holds the slot boundaries (edges) to cross. Edges are indexed by increasing distance from
    the query, so the indices of a slot's two edges sum to the last index. A set's expected score
    is the sum of its squared distances.
    """
    num_edges = 2 * projections
    ranks = np.arange(1, projections + 1)
    near_scores = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    scores = np.append(
        near_scores, (1 - ranks / (projections + 1) + near_scores)[::-1]
    ).tolist()
    selected, heap = [()], [(scores[0], (0,))]
    while heap and len(selected) < _PERTURBATIONS_PER_TABLE:
        _, perturbation = heapq.heappop(heap)
        if not any(num_edges - 1 - edge in perturbation for edge in perturbation):
            selected.append(perturbation)
        if (next_edge := perturbation[-1] + 1) < num_edges:
            for successor in (
                (*perturbation[:-1], next_edge),
                (*perturbation, next_edge),
            ):
                heapq.heappush(
                    heap, (sum(scores[edge] for edge in successor), successor)
                )
    return np.array(
        [[edge in edges for edge in range(num_edges)] for edges in selected], float
    )


class HashTables:
    """LSH functions for vectors of a fixed dimension, derived deterministically from the seed."""

    def __init__(self, hashing: LshConfig, length: int):
        self._hashing = hashing
        self._shape = (hashing.tables, hashing.projections)
        rng = np.random.default_rng([hashing.seed, length])
        self._directions = (
            rng.normal(size=(length, np.prod(self._shape))) / hashing.width
        )
        self._shifts = rng.random(self._shape)
        self._factors = rng.integers(_KEY_MULTIPLIER_BOUND, size=self._shape).astype(
            float
        )
        self._table_keys = rng.integers(_KEY_MULTIPLIER_BOUND, size=hashing.tables)

    def _place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's bucket key per table and its fractional offset in each slot."""
        projected = (vectors @ self._directions).reshape(
            len(vectors), *self._shape
        ) + self._shifts
        slots = np.floor(projected)
        return (
            np.einsum("vtp,tp->vt", slots, self._factors) + self._table_keys,
            projected - slots,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket key in each table."""
        batches = np.array_split(vectors, len(vectors) // 4096 + 1)
        return np.concatenate([self._place(batch)[0] for batch in batches])

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most likely first."""
        base_keys, slot_offsets = self._place(queries)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        key_deltas = np.broadcast_to(
            np.hstack([-self._factors, self._factors]), distances.shape
        )
        order = distances.argsort(axis=2)
        perturbations = _build_perturbation_sets(self._shape[1]).T
        scores = np.take_along_axis(distances, order, axis=2) ** 2 @ perturbations
        keys = (
            base_keys[:, :, None]
            + np.take_along_axis(key_deltas, order, axis=2) @ perturbations
        )
        best = scores.reshape(len(queries), -1).argsort(axis=1, kind="stable")
        return np.take_along_axis(
            keys.reshape(best.shape), best[:, : self._hashing.probes], axis=1
        )

    def candidates(
        self, vectors: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index the unit ``vectors``, then yield the row indices in each query's probed buckets."""
        keys = self.buckets(vectors).ravel()
        order = keys.argsort()
        keys, rows = keys[order], order // self._shape[0]
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            for probes in np.sort(
                self.probes(queries[start : start + QUERY_BATCH_SIZE])
            ):
                left = keys.searchsorted(probes)
                mask = np.zeros(len(vectors), bool)
                mask[
                    rows[concat_ranges(left, keys.searchsorted(probes, "right") - left)]
                ] = True
                yield np.flatnonzero(mask)


def tune(vectors: np.ndarray, k: int, recall: float) -> LshConfig:
    """Return the cheapest config that reaches ``recall`` at ``k`` on a sample of unit vectors.

    The first :data:`NUM_TUNING_QUERIES` vectors in the sample are used as queries.
    """
    if len(vectors) <= k + 1:
        return LshConfig()
    queries = vectors[:NUM_TUNING_QUERIES]
    cosines = queries @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    neighbours = np.argpartition(cosines, -k, axis=1)[:, -k:]
    distances = np.sqrt(
        (2 - 2 * np.take_along_axis(cosines, neighbours, axis=1)).clip(1e-4)
    )
    width = 3 * float(np.quantile(distances, recall))
    trials = []
    for projections in (1, 4, 6, 8, 10, 12, 14):
        max_probes = LshConfig.tables * _PERTURBATIONS_PER_TABLE
        hashing = LshConfig(projections=projections, width=width, probes=max_probes)
        tables = HashTables(hashing, vectors.shape[1])
        buckets, probes = tables.buckets(vectors), tables.probes(queries)
        # Probes needed to find each neighbour, or the total plus one if it is never found.
        probe_counts = [
            np.append(np.isin(probe_keys, buckets[row]), True).argmax() + 1
            for probe_keys, rows in zip(probes, neighbours)
            for row in rows
        ]
        num_probes = max(
            int(np.quantile(probe_counts, recall, method="higher")), hashing.tables
        )
        if num_probes <= probes.shape[1]:
            keys, probe_keys = np.sort(buckets.ravel()), probes[:, :num_probes]
            bucket_sizes = keys.searchsorted(probe_keys, "right") - keys.searchsorted(
                probe_keys
            )
            trials.append(
                ((bucket_sizes + 1).sum(), replace(hashing, probes=num_probes))
            )
    return min(trials, key=lambda trial: trial[0])[1]
