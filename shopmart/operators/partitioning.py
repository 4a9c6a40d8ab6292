"""Scale the shuffle partition count with the input to keep partition sizes bounded.

Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. Narrow
rows use many times that much memory in a task's hash tables and sort buffers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopmart.concurrency import get_shuffle_partitions
from shopmart.functions import ColumnOrName

# Deduplicating, joining and aggregating this many order lines uses about 200 MB.
TASK_ROWS = 250_000
# Above this, shuffle blocks are too small to fetch efficiently. Only session config can exceed it.
_MAX_PARTITIONS = 32_768


def estimate_partition_count(spark: SparkSession, row_count: int | None) -> int | None:
    """Return the partition count in full task waves, or None if Spark's default is sufficient."""
    wave_size = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    waves = math.ceil((row_count or 0) / (wave_size * TASK_ROWS))
    return (
        min(waves * wave_size, max(_MAX_PARTITIONS, get_shuffle_partitions(spark)))
        if waves > 1
        else None
    )


def spread(
    df: DataFrame, keys: Sequence[ColumnOrName], row_count: int | None
) -> DataFrame:
    """Repartition by ``keys`` to limit partition size if ``row_count``, an upper bound, is large.

    A later aggregation, window or join on those keys needs no additional shuffle. All rows for a
    key go to one partition, so the keys must be granular enough to avoid skew.
    """
    num_partitions = estimate_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df
