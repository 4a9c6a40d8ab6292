"""FIFO valuation of the first N units in a queue of lots, for queues of any length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.operators.ordering import with_running_sums


def compute_fifo_totals(
    demands: DataFrame,
    lots: DataFrame,
    key: str,
    order_by: Sequence[str],
    rates: Mapping[str, Column],
) -> DataFrame:
    """Add to each demand the sum of each per-unit rate over its key's first ``units`` units.

    Both inputs need a ``units`` column. Every demand starts at the head of the queue and may
    partially consume its last lot. Units beyond the available quantity contribute nothing.

    The total is piecewise linear, with breakpoints at lot boundaries. Breakpoints and demands are
    sorted together by queue position, which avoids joining each demand to the lots it consumes.
    """
    lots = lots.withColumns(rates).select(key, *order_by, "units", *rates)
    queued = with_running_sums(lots, order_by, {"_end": F.col("units")}, by=[key])

    def build_breakpoint(position: Column, sign: int) -> Column:
        slope_deltas = [(F.col(name) * sign).alias(f"_turn_{name}") for name in rates]
        return F.struct(position.alias("units"), *slope_deltas)

    end, position = F.col("_end"), F.col("units")
    breakpoints = queued.select(
        key,
        F.inline(
            F.array(
                build_breakpoint(end - F.col("units"), 1), build_breakpoint(end, -1)
            )
        ),
    )
    demand_points = demands.select(key, "units", F.struct("*").alias("_demand"))
    sums = {f"_slope_{name}": F.col(f"_turn_{name}") for name in rates}
    sums |= {f"_offset_{name}": F.col(f"_turn_{name}") * position for name in rates}
    cumulative = with_running_sums(
        breakpoints.unionByName(demand_points, allowMissingColumns=True),
        ["units"],
        sums,
        [key],
    )
    totals = [
        (position * F.col(f"_slope_{name}") - F.col(f"_offset_{name}")).alias(name)
        for name in rates
    ]
    return cumulative.where(F.col("_demand").isNotNull()).select("_demand.*", *totals)
