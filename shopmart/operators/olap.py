"""OLAP operators: subtotals, pivots, drill-across, rankings and shares."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName
from shopmart.functions.money import safe_divide, total
from shopmart.operators.joins import aggregate_for_skew_join, join_null_safe
from shopmart.operators.partitioning import spread
from shopmart.operators.quality import deduplicate
from shopmart.scratch import materialize


def compute_subtotals(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column],
    sets: Literal["rollup", "cube"] | Sequence[Sequence[str]],
) -> DataFrame:
    """Aggregate at several grouping levels in one pass.

    ``grouping_level`` is a bitmask of the rolled-up ``by`` columns, with the last column as the
    least significant bit. It distinguishes a subtotal from a group whose value is null.
    """
    if sets == "rollup":
        grouped = df.rollup(*by)
    elif sets == "cube":
        grouped = df.cube(*by)
    else:
        grouped = df.groupingSets(sets, *by)
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    totals = grouped.agg(
        F.grouping_id().cast("int").alias("grouping_level"), *aggregates
    )
    if sets in ("rollup", "cube") or not all(sets):
        # Unlike standard SQL, Spark returns no grand total for an empty input.
        empty_total = df.limit(0).agg(
            F.lit(2 ** len(by) - 1).alias("grouping_level"), *aggregates
        )
        combined = totals.withColumn("_has_rows", F.lit(True)).unionByName(
            empty_total, allowMissingColumns=True
        )
        totals = deduplicate(combined, ["grouping_level", *by], ["_has_rows"])
    return totals.select("grouping_level", *by, *measures)


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    values: Sequence[str],
    measure: str,
) -> DataFrame:
    """Pivot and sum a measure into one column per given value. Cells with no rows are null."""
    cells = [
        F.sum(F.when(F.col(pivot_col) == value, F.col(measure))).alias(value)
        for value in values
    ]
    return df.groupBy(*by).agg(*cells)


def drill_across(
    facts: Sequence[DataFrame], by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Sum several fact tables at the common grain ``by``, using 0 where a fact has no rows.

    Each fact table has the ``by`` columns and its own additive measures. Using a union instead of
    a join avoids double counting and groups null keys together. If the grain is so fine that the
    group count grows with the input, pass ``row_count`` to bound the partition size.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    combined = spread(combined, by, row_count)
    measures = [total(name).alias(name) for name in combined.columns if name not in by]
    return combined.groupBy(*by).agg(*measures)


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall, with their rank as ``place``.

    With ``ties``, tied rows share a rank and are all kept. Each task drops rows outside its local
    top ``n`` before the shuffle, so large groups are safe.
    """
    if not by and not ties:
        df = df.orderBy(*order_by).limit(n)
    rank = F.rank() if ties else F.row_number()
    ranked = df.withColumn(
        "place", rank.over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(F.col("place") <= n)


def share_of_parent(
    members: DataFrame, parent_keys: Sequence[str], measure: str
) -> DataFrame:
    """Add each member's ``share_of_parent`` and ``share_of_total``, null where the sum is 0."""
    members = materialize(members)
    totals = aggregate_for_skew_join(
        members, parent_keys, F.sum(measure).alias("_parent_total")
    )
    shares = {
        "share_of_parent": safe_divide(measure, "_parent_total"),
        "share_of_total": safe_divide(measure, members.agg(F.sum(measure)).scalar()),
    }
    return (
        join_null_safe(members, totals, parent_keys)
        .withColumns(shares)
        .drop("_parent_total")
    )
