"""Join helpers for nullable or skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.partitioning import estimate_partition_count
from shopmart.scratch import materialize

# A hash table of this many narrow rows uses tens of megabytes.
BROADCAST_ROWS = 1_000_000
# The hot key threshold is this many times the average bucket size, so hot buckets are clear outliers.
_BUCKETS_PER_HOT_KEY = 16


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table of ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small; otherwise let Spark plan the join."""
    return F.broadcast(df) if fits_broadcast(row_count) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it is small enough.

    Spark would also detect a small table, but only after shuffling the other side of the join.
    """
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys are not in ``existing``, without shuffling it if ``df`` is small."""
    keys = list(keys)
    matched = existing.select(keys).join(
        materialize_lookup(df.select(keys).distinct()), keys, "semi"
    )
    return materialize(df.join(matched, keys, "anti").select(df.columns))


def prune_by_keys(df: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Filter out rows that cannot match ``lookup_keys`` on an integer key, without a shuffle.

    The key range is pushed down to the scan. Small key sets also use a broadcast semi join.
    """
    count, min_key, max_key = lookup_keys.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    df = df.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if not fits_broadcast(count):
        return df
    return df.join(F.broadcast(lookup_keys.select(key)), key, "semi").select(df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key, keeping the result eligible for AQE skew join optimization.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle, and it
    skips the shuffle for an input already grouped by the join key. Also grouping by the key's
    hash produces the same groups but preserves that shuffle.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, keeping the result eligible for AQE skew join optimization."""
    return aggregate_for_skew_join(df, keys, F.count("*")).select(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, row_count: int | None = None
) -> DataFrame:
    """Return the keys that have more than ``threshold`` rows, with their ``row_count``.

    If ``row_count`` is large, ``df`` is read twice: first to count rows per hash bucket, then to
    count keys only in buckets above the threshold, so no task holds a fixed fraction of all keys.
    """
    if estimate_partition_count(df.sparkSession, row_count):
        num_buckets = math.ceil(_BUCKETS_PER_HOT_KEY * row_count / (threshold + 1))
        df = df.select(*keys, F.pmod(F.xxhash64(*keys), num_buckets).alias("_bucket"))
        hot_buckets = df.groupBy("_bucket").count().where(F.col("count") > threshold)
        df = df.join(
            materialize_lookup(hot_buckets.select("_bucket")), "_bucket", "semi"
        )
    key_counts = aggregate_for_skew_join(df, keys, F.count("*").alias("row_count"))
    return key_counts.where(F.col("row_count") > threshold)
