"""Running sums and lead values for windows too large for a single task.

The input is range-partitioned into roughly equal partitions, regardless of group sizes. Each
partition is processed by one task and shares only one or two boundary rows with the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.functions import ColumnOrName
from shopmart.operators.joins import join_null_safe
from shopmart.scratch import materialize


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Spark resamples range boundaries on each read, so materialize to keep them stable.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return materialize(partitioned)


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Assign one partition per range; hashing would give some several ranges and others none."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums that include the current row, per group or over the whole table.

    Sum ``lit(1)`` to get row numbers. ``order_by`` must be unique within each group.
    """
    partitioned = _assign_range_partitions(df, [*by, *order_by])
    segment_keys = ["_range", *by]
    totals = partitioned.groupBy(*segment_keys).agg(
        *[F.sum(sums[name]).alias(name) for name in sums]
    )
    if by:
        group = F.struct(*by)
        range_window = Window.partitionBy("_range")
        is_boundary = group.isin(
            F.min(group).over(range_window), F.max(group).over(range_window)
        )
        totals = totals.withColumn("_at_border", is_boundary).where("_at_border")
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = F.struct(*[F.sum(name).over(preceding).alias(name) for name in sums])
    # Safe to broadcast: at most two rows per range, for its first and last groups.
    offsets = F.broadcast(totals.select(*segment_keys, prefix_sums.alias("_carried")))

    window = Window.partitionBy(*segment_keys).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {
        name: F.zeroifnull(F.col("_carried")[name])
        + F.zeroifnull(F.sum(expr).over(window))
        for name, expr in sums.items()
    }
    joined = join_null_safe(
        _repartition_by_range_id(partitioned), offsets, segment_keys, "left"
    )
    return joined.withColumns(running_sums).select(*df.columns, *sums)


def with_next_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's next row as ``output_col``, or null for the key's last row."""
    sort_cols = [key, *order_by]
    partitioned = _assign_range_partitions(df, sort_cols)
    key_value = F.struct(F.col(key).alias("key"), value.alias("value"))
    heads = partitioned.groupBy("_range").agg(
        F.min_by(key_value, F.struct(*sort_cols)).alias("_head")
    )
    # Safe to broadcast: one row per range, holding the first row of the next range.
    next_heads = F.broadcast(
        heads.withColumn("_head", F.lead("_head").over(Window.orderBy("_range")))
    )

    local_lead = F.lead(key_value).over(
        Window.partitionBy("_range").orderBy(*sort_cols)
    )
    joined = (
        _repartition_by_range_id(partitioned)
        .withColumn("_next", local_lead)
        .join(next_heads, "_range")
    )
    next_row = F.coalesce("_next", "_head")
    is_same_key = next_row["key"].eqNullSafe(F.col(key))
    return joined.select(
        *df.columns, F.when(is_same_key, next_row["value"]).alias(output_col)
    )
