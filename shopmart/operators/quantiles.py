"""Exact quantiles of amounts and counts, without sorting or collecting an entire group.

Spark's ``percentile`` holds all distinct values of a group in one task. This module uses a
histogram to find the narrow bins containing the target ranks, and sorts only those bins.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.operators.joins import materialize_lookup, join_null_safe

# Bins grow by a factor of e^(1/256), or 0.4%, so a few thousand cover any range of amounts.
_BINS_PER_LOG_UNIT = 256


def _get_bin_index(value: str) -> Column:
    number = F.col(value).cast("double")
    return (F.signum(number) * F.log1p(F.abs(number)) * _BINS_PER_LOG_UNIT).cast("int")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_rows"))


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per group with the named quantiles of its non-null values.

    With ``interpolate``, quantile q of n values is interpolated at position q*(n-1) as a double,
    like ``percentile_cont``. Otherwise, it is the smallest value whose cumulative distribution
    is at least q, like ``percentile_disc``. Reads ``df`` twice.
    """
    group_size = F.col("_size")
    positions = {
        name: (
            Decimal(str(q)) * (group_size - 1)
            if interpolate
            else F.greatest(F.ceil(Decimal(str(q)) * group_size) - 1, F.lit(0))
        )
        for name, q in quantiles.items()
    }
    ranks = F.array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)]
    )

    binned = df.select(*by, value, _get_bin_index(value).alias("_bin")).dropna(
        subset=[value]
    )
    group_window = Window.partitionBy(*by)
    target_bins = (
        binned.groupBy(*by, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows"),
        )
        .withColumn("_size", F.sum("_rows").over(group_window))
        .where(F.exists(ranks, _contains_rank))
        .drop("_rows")
    )
    bin_window = Window.partitionBy(*by, "_bin").orderBy(value)
    ranked = (
        join_null_safe(binned, materialize_lookup(target_bins), [*by, "_bin"])
        .groupBy(*target_bins.columns, value)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bin_window) - F.col("_rows"),
        )
    )

    def get_value_at(position: Column) -> Column:
        low = F.max(F.when(_contains_rank(F.floor(position)), F.col(value)))
        if not interpolate:
            return low
        high = F.max(F.when(_contains_rank(F.ceil(position)), F.col(value)))
        fraction = F.max(position - F.floor(position))
        return (low + (high - low) * fraction).cast("double")

    return ranked.groupBy(*by).agg(
        *[get_value_at(pos).alias(name) for name, pos in positions.items()]
    )


def summarize_distribution(
    df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``count``, ``mean``, sample ``stddev`` and exact quantiles of a value per group.

    Reads ``df`` three times, so pass a stored or materialized table.
    """
    moments = df.groupBy(*by).agg(
        F.count(value).alias("count"),
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )
    return join_null_safe(
        moments, exact_quantiles(df, by, value, quantiles), by, "left"
    )
