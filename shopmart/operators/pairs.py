"""Pairwise combinations of group members, for outputs that need the pairs themselves.

Groups are split into chunks and paired chunk by chunk. No single row or task holds an entire
large group, and its pairs are distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.operators import partitioning
from shopmart.scratch import materialize

CHUNK_SIZE = 512


def chunk_members(
    df: DataFrame,
    group: str,
    member: str,
    group_size: str,
    chunk_size: int = CHUNK_SIZE,
    row_count: int | None = None,
) -> DataFrame:
    """Collect each group into arrays of up to roughly ``chunk_size`` members.

    ``group_size`` may be an overestimate, or null for a group that fits in one chunk. Returns
    ``group``, its number of ``chunks``, the ``chunk`` index and the ``members``. Pass
    ``row_count`` to bound the partition size.
    """
    num_chunks = F.coalesce(F.ceil(F.col(group_size) / chunk_size), F.lit(1))
    chunk_id = F.pmod(F.xxhash64(member), num_chunks)
    # The struct stops Spark from reusing an upstream join's partitioning by group, which would
    # keep all chunks of a group in one task. The leading hash is much faster to sort by.
    chunk_key = F.struct(
        group, num_chunks.alias("chunks"), chunk_id.alias("chunk")
    ).alias("name")
    keyed = df.select(
        F.xxhash64(group).alias("_hash"), chunk_key, F.col(member).alias("_member")
    )
    keyed = partitioning.spread(keyed, ["_hash", "name"], row_count)
    chunks = keyed.groupBy("_hash", "name").agg(
        F.collect_list("_member").alias("members")
    )
    return materialize(
        chunks.select("name.*", F.sort_array("members").alias("members"))
    )


def estimate_pair_count(chunks: DataFrame) -> int:
    """Estimate the number of pairs, assuming all chunks in a group are the same size."""
    size = F.size("members").cast("double")
    return int(
        chunks.agg(F.sum(size * (size * F.col("chunks") - 1) / 2)).first()[0] or 0
    )


def explode_pairs(chunk_pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the cross product of ``members`` and ``partners`` into ``low`` and ``high`` pairs."""
    # These rows are small but explode into many pairs, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(chunk_pairs.sparkSession)
    partitioned = chunk_pairs.repartition(
        num_partitions, F.col("members")[0], F.col("partners")[0]
    )
    pairs = partitioned.select(
        *keep_cols, "partners", F.explode("members").alias("member")
    ).select(*keep_cols, "member", F.explode("partners").alias("partner"))
    pair_cols = ("member", "partner")
    return pairs.select(
        *keep_cols,
        F.least(*pair_cols).alias("low"),
        F.greatest(*pair_cols).alias("high")
    )


def generate_group_pairs(chunks: DataFrame, group: str) -> DataFrame:
    """Return each unordered pair of group members once, as ``group``, ``low`` and ``high``."""
    later_members = F.slice("members", F.col("position") + 2, F.size("members"))
    intra_chunk_pairs = chunks.select(
        group, "members", F.posexplode("members").alias("position", "low")
    ).select(group, "low", F.explode(later_members).alias("high"))

    split_groups = chunks.where(F.col("chunks") > 1).select(group, "chunk", "members")
    later_chunks = F.explode(F.sequence(F.col("chunk") + 1, F.col("chunks") - 1))
    partners = chunks.where(F.col("chunk") < F.col("chunks") - 1).select(
        group, later_chunks.alias("chunk"), F.col("members").alias("partners")
    )
    return intra_chunk_pairs.unionByName(
        explode_pairs(split_groups.join(partners, [group, "chunk"]), group)
    )
