"""Detect and salt hot keys before a shuffle, using row counts from a few thousand hash buckets.

Adaptive query execution (AQE) detects skew only after the shuffle, only for joins, and only by
compressed size. Identical rows compress to almost nothing, so it misses the skew they cause.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.functions import ColumnOrName
from shopmart.operators.joins import fits_broadcast
from shopmart.operators.partitioning import TASK_ROWS, spread

MIN_ROWS_PER_SALT = 10_000
_NUM_BUCKETS = 4096
# Each salt covers this many average-sized buckets, so replication grows a lookup by at most 25%.
_BUCKETS_PER_SALT = 4


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.hash(key), _NUM_BUCKETS)


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any key has enough rows to fill a task or increase its load by 25%."""
    size = F.col("count")
    bucket_counts = df.groupBy(_hash_bucket(key)).count()
    # Estimate the hot key's row count as the difference between the largest and smallest buckets.
    min_size = F.when(F.count("*") == _NUM_BUCKETS, F.min(size)).otherwise(0)
    rows_per_task = F.sum(size) / get_shuffle_partitions(df.sparkSession)
    threshold = F.greatest(
        F.least(rows_per_task / 4, F.lit(TASK_ROWS)), F.lit(MIN_ROWS_PER_SALT)
    )
    return bool(bucket_counts.agg(F.max(size) - min_size > threshold).first()[0])


def _measure_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, dict[str, dict[int, int]]]:
    """Return the row count and, per key, the salt count of each bucket that needs more than one."""
    hashed = df.select(
        F.posexplode(F.array(*map(_hash_bucket, keys))).alias("position", "bucket")
    )
    bucket_counts = hashed.groupBy("position", "bucket").count().collect()
    row_count = sum(size for _, _, size in bucket_counts) // len(keys)
    mean_size = row_count / _NUM_BUCKETS
    rows_per_salt = max(_BUCKETS_PER_SALT * mean_size, MIN_ROWS_PER_SALT)
    salt_counts = {key: {} for key in keys}
    for position, bucket, size in bucket_counts:
        if size > rows_per_salt:
            salt_counts[keys[position]][bucket] = math.ceil(size / rows_per_salt)
    return row_count, salt_counts


def _salt_count(key: str, salts_by_bucket: Mapping[int, int]) -> Column:
    if not salts_by_bucket:
        return F.lit(1)
    salt_count_map = F.create_map(
        *map(F.lit, chain.from_iterable(salts_by_bucket.items()))
    )
    return F.coalesce(salt_count_map[_hash_bucket(key)], F.lit(1))


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    salt_source: Column,
    salts_by_bucket: Mapping[int, int],
    row_count: int | None = None,
) -> DataFrame:
    if not salts_by_bucket:
        return spread(df, [key], row_count).join(lookup, key, how)
    num_salts = _salt_count(key, salts_by_bucket)
    salted = spread(
        df.withColumn("_salt", F.pmod(salt_source, num_salts)),
        [key, "_salt"],
        row_count,
    )
    # Equal keys of different types would hash to different buckets.
    lookup = lookup.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_salted_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Left-join each lookup on its key, salting hot keys to distribute their rows across tasks.

    ``row_id`` must distinguish duplicate rows and be stable across task retries, e.g. the row's
    position in a file. ``df`` is read twice, the first time for its join keys only.
    """
    _, salt_counts = _measure_skew(df, list(lookups))
    for key, salts_by_bucket in salt_counts.items():
        df = _salted_join(df, lookups[key], key, "left", F.col(row_id), salts_by_bucket)
    return df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    how: str = "left",
    keys_like: DataFrame | None = None,
    lookup_count: int = 0,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys (including null).

    ``salt_by`` should vary among rows with the same key. Hot keys are detected in an extra pass
    over ``df``, or over ``keys_like``, a cheaper table with a similar key distribution. If the
    lookup may be the larger side, pass ``lookup_count`` to keep task sizes bounded.
    """
    row_count, salt_counts = _measure_skew(
        df if keys_like is None else keys_like, [key]
    )
    row_count = max(row_count, lookup_count)
    return _salted_join(
        df, lookup, key, how, F.xxhash64(salt_by), salt_counts[key], row_count
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    how: str = "left",
    keys_like: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Join a narrow lookup to skewed data: broadcast it if small, otherwise use a salted join.

    The lookup is counted unless ``row_count`` bounds it, so it should be cheap to read twice.
    """
    lookup_count = lookup.count() if row_count is None else row_count
    if fits_broadcast(lookup_count):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, salt_by, how, keys_like, lookup_count)


def salted_partial_sums(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    values: Mapping[str, ColumnOrName],
    salt_by: ColumnOrName,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Sum ``values`` per ``key`` and ``by``, with bounded task sizes at any key cardinality.

    A hot key produces several partial sums, one row per salt. Every group then has few rows,
    so the result can be repartitioned by key for the final aggregation. Hot keys are detected
    as in :func:`salted_join`.
    """
    row_count, salt_counts = _measure_skew(
        df if keys_like is None else keys_like, [key]
    )
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), _salt_count(key, salt_counts[key]))
    )
    grain = [key, *by, "_salt"]
    sum_exprs = [F.sum(value).alias(name) for name, value in values.items()]
    return (
        spread(salted, grain, row_count).groupBy(*grain).agg(*sum_exprs).drop("_salt")
    )
