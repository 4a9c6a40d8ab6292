"""Pro rata allocation of amounts, exact to the cent, using the largest remainder method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.money import AMOUNT_TYPE
from shopmart.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    aggregate_for_skew_join,
)
from shopmart.operators.ordering import with_running_sums
from shopmart.operators.partitioning import spread
from shopmart.scratch import materialize

ROWS_PER_TASK = 200_000


def _add_truncated_shares(
    lines: DataFrame, amount_col: str, weight_sum: Column, line_count: Column
) -> DataFrame:
    """Add each line's share truncated to whole ``_cents``, and the division's ``_remainder``."""
    with_stats = lines.withColumns({"_weight_sum": weight_sum, "_count": line_count})
    all_weights_zero = F.col("_weight_sum") == 0
    weight = F.when(all_weights_zero, 1).otherwise(F.col("_weight"))
    fractions = with_stats.withColumn(
        "_due", (F.abs(amount_col) * 100).cast("decimal(18,0)")
    ).withColumns(
        {
            "_dividend": F.col("_due") * weight,
            "_divisor": F.when(all_weights_zero, F.col("_count")).otherwise(
                F.col("_weight_sum")
            ),
        }
    )
    return fractions.withColumns(
        {
            "_cents": F.expr("_dividend div _divisor"),
            "_remainder": F.expr("_dividend % _divisor"),
        }
    )


def _final_share(amount_col: str, rank: Column, allocated_cents: Column) -> Column:
    cents = F.col("_cents") + (rank <= F.col("_due") - allocated_cents).cast("int")
    signed_cents = F.when(F.col(amount_col) < 0, -cents).otherwise(cents)
    return (signed_cents * F.expr("0.01")).cast(AMOUNT_TYPE).alias("allocated")


def _allocate_in_windows(
    lines: DataFrame, key: str, amount_col: str, tie_break_col: str
) -> DataFrame:
    window = Window.partitionBy(key)
    shares = _add_truncated_shares(
        lines, amount_col, F.sum("_weight").over(window), F.count("*").over(window)
    )
    rank = F.row_number().over(window.orderBy(F.desc("_remainder"), tie_break_col))
    return shares.select(
        *lines.columns, _final_share(amount_col, rank, F.sum("_cents").over(window))
    )


def _allocate_across_tasks(
    lines: DataFrame, key: str, amount_col: str, tie_break_col: str, key_count: int
) -> DataFrame:
    def aggregate_by_key(df: DataFrame, *aggregates: Column) -> DataFrame:
        return broadcast_if_small(
            materialize(aggregate_for_skew_join(df, [key], *aggregates)), key_count
        )

    lines = materialize(lines)
    key_stats = aggregate_by_key(
        lines, F.sum("_weight").alias("_sum"), F.count("*").alias("_size")
    )
    shares = _add_truncated_shares(
        lines.join(key_stats, key), amount_col, F.col("_sum"), F.col("_size")
    )
    shares = shares.select(*lines.columns, "_due", "_cents", "_remainder")
    ranked = with_running_sums(
        shares, [F.desc("_remainder"), tie_break_col], {"_place": F.lit(1)}, by=[key]
    )
    allocated_totals = aggregate_by_key(shares, F.sum("_cents").alias("_given"))
    share = _final_share(amount_col, F.col("_place"), F.col("_given"))
    return ranked.join(allocated_totals, key).select(*lines.columns, share)


def allocate(
    totals: DataFrame,
    lines: DataFrame,
    key: str,
    amount_col: str,
    weight_col: str,
    tie_break_col: str,
    hot_keys: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``allocated`` to each line: its weighted share of its key's amount in ``totals``.

    Shares are rounded towards zero, and leftover cents are assigned by largest remainder, then
    lowest ``tie_break_col``, so shares sum exactly to the amount. Negative and null weights count
    as 0, and the amount is split equally if all weights are 0. A null amount counts as 0.

    ``hot_keys`` defaults to the keys with more than ``ROWS_PER_TASK`` lines. These use a slower
    but equivalent path that distributes each key across tasks. Pass the ``row_count`` of
    ``lines`` to bound the task size for the remaining keys.
    """
    totals = totals.select(key, F.coalesce(amount_col, F.lit(0)).alias(amount_col))
    weighted = lines.withColumn("_weight", F.greatest(weight_col, F.lit(0)))
    if hot_keys is None:
        hot_keys = find_hot_keys(lines, [key], ROWS_PER_TASK)
    hot_keys = materialize(hot_keys.select(key))
    if key_count := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, key_count)
        hot_totals = broadcast_if_small(
            totals.join(hot_keys, key, "left_semi"), key_count
        )
        regular_lines = weighted.join(hot_keys, key, "left_anti")
        regular_lines = spread(regular_lines, [key], row_count).join(totals, key)
        hot_lines = weighted.join(hot_totals, key)
        shares = _allocate_in_windows(
            regular_lines, key, amount_col, tie_break_col
        ).unionByName(
            _allocate_across_tasks(hot_lines, key, amount_col, tie_break_col, key_count)
        )
    else:
        regular_lines = spread(weighted, [key], row_count).join(totals, key)
        shares = _allocate_in_windows(regular_lines, key, amount_col, tie_break_col)
    return shares.select(*lines.columns, "allocated")
