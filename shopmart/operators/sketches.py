"""Bounded-size sketches that approximate aggregations which would otherwise need a full shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(key: ColumnOrName) -> Column:
    """Aggregate keys into a HyperLogLog sketch that can be stored and merged with others."""
    return F.hll_sketch_agg(key, _REGISTER_BITS)


def merged_distinct_count(sketch: ColumnOrName) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def approximate_quantiles(
    value: ColumnOrName, quantiles: Mapping[str, float], rank_error: float
) -> Sequence[Column]:
    """Return one aggregate per named quantile, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), math.ceil(2 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def find_frequent_items(
    df: DataFrame, item_col: str, min_share: float, error: float
) -> DataFrame:
    """Find non-null items with a share of at least ``min_share``, in one pass and fixed memory.

    Returns ``item``, its estimated ``count`` and the exact ``total``. Counts are off by less than
    ``error * total``, and no item with a share below ``min_share - error`` is reported.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must lie between 0 and the share")
    # A sketch that tracks m items miscounts by at most 3.5/m of the total: here, half the error.
    max_tracked = math.ceil(7 / error)
    top_k = math.ceil(1 / (min_share - error)) + 1
    summary = df.agg(
        F.expr(f"approx_top_k(`{item_col}`, {top_k}, {max_tracked})").alias("leaders"),
        F.count(item_col).alias("total"),
    )
    return summary.select(F.inline("leaders"), "total").where(
        F.col("item").isNotNull()
        & (F.col("count") >= (min_share - error / 2) * F.col("total"))
    )
