"""Nearest neighbour search: multiprobe LSH finds candidates and exact cosine similarity ranks them.

Vectors are hash-partitioned by id into shards of bounded size, so even a skewed bucket of a million
identical vectors is split. Queries are sent to the shards in blocks, and each task returns only the
top k per query. Two join strategies yield the same candidates; the one that shuffles fewer rows is
used:

* Cross join: every block is sent to every shard, and each task builds its own hash tables. This is
  cheapest with few blocks, but its cost grows with the product of the vector and query counts.
* Bucket join: vectors are keyed by their buckets and queries by the buckets they probe, so blocks
  and shards are cross joined only within a bucket. Each row is shuffled about once per table or
  probe.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.llm.arrays import to_lists
from shopmart.llm.corpus import bounded_sample, deduplicate_by_id
from shopmart.llm.multiprobe import (
    QUERY_BATCH_SIZE,
    NUM_TUNING_QUERIES,
    LshConfig,
    HashTables,
    tune,
)
from shopmart.llm.tasks import map_slices, prepare_workers
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize, set_aside

# Approximate limit on the number of values in a shard, a query block or the tuning sample.
NUMBERS_PER_TASK = 1 << 22
_MAX_KEY_DIMENSIONS = 64
_MIN_SHARD_SIZE = 4096
_HASHED_VECTOR_SCHEMA = (
    "vec_id bigint, embedding array<double>, length int, buckets array<bigint>"
)
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    valid = vectors.where(is_finite & F.exists(values, lambda value: value != 0))
    valid = deduplicate_by_id(
        valid.select("vec_id", values.alias("embedding")), "vec_id", "embedding"
    )
    return valid.withColumn("length", F.size("embedding"))


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled losslessly by powers of two to avoid overflow."""
    values = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.sqrt(np.einsum("vd,vd->v", values, values))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, hashing: LshConfig | None
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids, (vectors, norms) = shard["vec_id"].to_numpy(), _to_scaled_matrix(shard)
        query_ids, (queries, query_norms) = block[
            "vec_id"
        ].to_numpy(), _to_scaled_matrix(block)
        candidates: Iterable[np.ndarray] = repeat(np.arange(len(ids)))
        if hashing:
            normalized = vectors / norms[:, None], queries / query_norms[:, None]
            candidates = HashTables(hashing, vectors.shape[1]).candidates(*normalized)
        for query_id, query, norm, rows in zip(
            query_ids, queries, query_norms, candidates
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike a matrix product, this scores identical vectors equally at any row position.
            scores = np.einsum("vd,d->v", vectors[rows], query) / (norms[rows] * norm)
            threshold = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
            top_k = np.flatnonzero(scores >= threshold)
            top_k = top_k[np.lexsort([ids[rows[top_k]], -scores[top_k]])[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class _BucketedSearchInputs:
    """Vectors and queries keyed by ``bucket``, with per-bucket ``shards`` and ``blocks`` counts."""

    vectors: DataFrame
    queries: DataFrame
    rows_shuffled: int
    # LSH config for selecting candidates within a shard. If None, every vector is a candidate.
    hashing: LshConfig | None = None

    def best_of_each_tile(self, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in every shard it is paired with."""
        hashing = self.hashing

        def group(df: DataFrame, hash_col: str, replicate_col: str):
            partition_id = F.pmod(F.xxhash64("vec_id"), F.col(f"{hash_col}s")).cast(
                "int"
            )
            replica_ids = F.sequence(
                F.lit(0), F.col(f"{replicate_col}s").cast("int") - 1
            )
            tile_cols = partition_id.alias(hash_col), F.explode(replica_ids).alias(
                replicate_col
            )
            df = df.select("vec_id", "embedding", "length", "bucket", *tile_cols)
            return df.groupBy("length", "bucket", "shard", "block")

        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, hashing)

        queries = self.queries.toDF(*self.queries.columns)
        tiles = group(self.vectors, "shard", "block").cogroup(
            group(queries, "block", "shard")
        )
        return tiles.applyInArrow(search, _SEARCH_RESULT_SCHEMA)


def _assign_buckets(
    vectors: DataFrame,
    hashing: LshConfig,
    key_func: Callable[[HashTables, np.ndarray], np.ndarray],
) -> DataFrame:
    """Explode each vector into one row per ``bucket`` key returned by ``key_func``."""

    def hash_batch(batch: pa.RecordBatch, tables: HashTables) -> pa.RecordBatch:
        values, norms = _to_scaled_matrix(pa.Table.from_batches([batch]))
        keys = key_func(tables, values / norms[:, None]).astype(np.int64)
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        return batch.append_column("buckets", to_lists(keys.ravel(), offsets))

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                same_length = batch.filter(lengths == length)
                tables = HashTables(hashing, length)
                for start in range(0, len(same_length), QUERY_BATCH_SIZE):
                    yield hash_batch(
                        same_length[start : start + QUERY_BATCH_SIZE], tables
                    )

    df = set_aside(
        map_slices(vectors, "embedding", hash_partition, _HASHED_VECTOR_SCHEMA),
        "hashed-vectors",
    )
    return df.select(*vectors.columns, F.explode("buckets").alias("bucket"))


def _meeting_in_buckets(
    vectors: DataFrame, queries: DataFrame, hashing: LshConfig, rows_per_task: int
) -> _BucketedSearchInputs:
    """Build the bucket join inputs, keeping only buckets that have both vectors and queries."""
    vectors = _assign_buckets(vectors, hashing, HashTables.buckets)
    queries = _assign_buckets(queries, hashing, HashTables.probes)
    vector_counts = vectors.groupBy("bucket").agg(F.count("*").alias("held"))
    query_counts = queries.groupBy("bucket").agg(F.count("*").alias("asked"))
    num_shards, num_blocks = (
        F.ceil(F.col(name) / rows_per_task) for name in ("held", "asked")
    )
    bucket_sizes = materialize(vector_counts.join(query_counts, "bucket"))
    shuffle_cost = F.sum(F.col("held") * num_blocks + F.col("asked") * num_shards)
    num_buckets, rows_shuffled = bucket_sizes.agg(
        F.count("*"), F.zeroifnull(shuffle_cost)
    ).first()
    splits = bucket_sizes.select(
        "bucket", num_shards.alias("shards"), num_blocks.alias("blocks")
    )
    inputs = [
        join_lookup(
            df, splits, "bucket", salt_by="vec_id", how="inner", row_count=num_buckets
        )
        for df in (vectors, queries)
    ]
    return _BucketedSearchInputs(*inputs, rows_shuffled)


class VectorIndex:
    """Nearest neighbour index over a table of ``vec_id`` and ``embedding``.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are
    excluded as both queries and candidates. Only vectors of the same dimension are compared. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.

    LSH parameters are tuned for the target ``recall`` on a sample of at most ``sample_size``
    vectors plus the true neighbours of 200 of them. Every vector is indexed.
    """

    def __init__(
        self, vectors: DataFrame, recall: float = 0.98, sample_size: int = 16_384
    ):
        self._vectors = _filter_valid_vectors(vectors)
        self._recall = recall
        stats = (
            F.count("*"),
            F.zeroifnull(F.max("length")),
            F.mode("length", deterministic=True),
        )
        self._count, max_length, self._usual_length = self._vectors.agg(*stats).first()
        self._rows_per_task = max(
            NUMBERS_PER_TASK // (max_length + _MAX_KEY_DIMENSIONS), 1
        )
        self._sample_size = min(sample_size, self._rows_per_task)

    def tune(self, k: int) -> LshConfig:
        """Return the tuned LSH config that :meth:`search` uses by default."""
        eligible = self._vectors.where(F.col("length") == self._usual_length)
        sample_df = bounded_sample(eligible, "vec_id", self._sample_size, self._count)
        if not len(sample := sample_df.toArrow()):
            return LshConfig()
        if self._count > self._sample_size:
            # Neighbours are closer in the full table than in the sample, allowing smaller buckets.
            ids = self.search_exactly(sample_df.limit(NUM_TUNING_QUERIES), k).select(
                "vec_id"
            )
            nearest = (
                eligible.join(F.broadcast(ids), "vec_id", "semi")
                .toArrow()
                .sort_by("vec_id")
            )
            nearest = nearest.filter(~np.isin(nearest["vec_id"], sample["vec_id"]))
            sample = pa.concat_tables([sample, nearest], promote_options="default")
        vectors, norms = _to_scaled_matrix(sample)
        return tune(vectors / norms[:, None], k, self._recall)

    def search(
        self, queries: DataFrame, k: int = 5, hashing: LshConfig | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id, rank, vec_id, score`` rows.

        Queries have the same columns as the indexed vectors and never match their own id. The
        score is the exact cosine similarity, with ties broken by the smaller id. A query whose
        buckets contain fewer than ``k`` vectors falls back to brute-force search.
        """
        queries = materialize(_filter_valid_vectors(queries))
        results = materialize(self._nearest(queries, k, hashing or self.tune(k)))
        complete = results.where(F.col("rank") == k).select("query_id")
        incomplete = materialize(
            queries.join(complete.toDF("vec_id"), "vec_id", "anti")
        )
        if not incomplete.count():
            return results
        return results.join(complete, "query_id", "semi").union(
            self._nearest(incomplete, k, None)
        )

    def search_exactly(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run an exact, brute-force :meth:`search` that compares each query with every vector."""
        return self._nearest(materialize(_filter_valid_vectors(queries)), k, None)

    def measure_recall(self, queries: DataFrame, k: int = 5) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds, or 1 if none exist."""
        hits = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self.search_exactly(queries, k).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))
        ).first()[0]

    def _cheapest_meeting(
        self, queries: DataFrame, hashing: LshConfig | None
    ) -> _BucketedSearchInputs:
        num_queries = queries.count()
        parallelism = min(
            get_shuffle_partitions(queries.sparkSession), self._count // _MIN_SHARD_SIZE
        )
        num_shards = max(math.ceil(self._count / self._rows_per_task), parallelism, 1)
        num_blocks = max(math.ceil(num_queries / self._rows_per_task), 1)
        bucket_cols = {
            "bucket": F.lit(0),
            "shards": F.lit(num_shards),
            "blocks": F.lit(num_blocks),
        }
        inputs = [df.withColumns(bucket_cols) for df in (self._vectors, queries)]
        cross_join = _BucketedSearchInputs(
            *inputs, self._count * num_blocks + num_queries * num_shards, hashing
        )
        if not hashing:
            return cross_join
        if (
            cross_join.rows_shuffled
            <= self._count * hashing.tables + num_queries * hashing.probes
        ):
            return cross_join
        bucket_join = _meeting_in_buckets(
            self._vectors, queries, hashing, self._rows_per_task
        )
        return min(cross_join, bucket_join, key=lambda strategy: strategy.rows_shuffled)

    def _nearest(
        self, queries: DataFrame, k: int, hashing: LshConfig | None
    ) -> DataFrame:
        if k < 1:
            raise ValueError("Ask for at least one neighbour.")
        prepare_workers(queries.sparkSession)
        candidates = self._cheapest_meeting(queries, hashing).best_of_each_tile(k)
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        # Duplicates of a neighbour found through several hash tables share the same dense rank.
        rank = F.dense_rank().over(score_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(F.col("rank") <= k).distinct()
