"""Date spines, and time series operators that treat missing periods as zero."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName
from shopmart.functions.dates import date_key, month_of
from shopmart.functions.money import total
from shopmart.operators.partitioning import spread
from shopmart.scratch import materialize

Granularity = Literal["day", "month"]


def _explode_periods(
    start: ColumnOrName, end: ColumnOrName, granularity: Granularity
) -> Column:
    return F.explode(F.sequence(start, end, F.expr(f"INTERVAL 1 {granularity}")))


def build_date_spine(
    df: DataFrame, period_col: str, granularity: Granularity = "day"
) -> DataFrame:
    """Return one row per day or month from the earliest to the latest date in ``period_col``."""
    bounds = df.agg(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
    return bounds.select(
        _explode_periods("first", "last", granularity).alias(period_col)
    )


def date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension covering all dates in ``date_col``. Weeks follow ISO 8601."""
    weekday = F.weekday(date_col) + 1
    return build_date_spine(df, date_col).select(
        date_key(date_col).alias("date_key"),
        F.col(date_col).alias("date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        month_of(date_col).alias("month_start"),
        F.extract(F.lit("YEAROFWEEK"), date_col).alias("iso_year"),
        F.weekofyear(date_col).alias("iso_week"),
        weekday.alias("iso_weekday"),
        (weekday >= 6).alias("is_weekend"),
    )


def fill_missing_periods(
    totals: DataFrame,
    by: Sequence[str],
    period_col: str,
    granularity: Granularity = "day",
) -> DataFrame:
    """Fill gaps so that each group has a row for every period in the table's date range.

    Columns other than ``by`` and ``period_col`` must be additive measures, and are zero-filled.
    """
    totals = materialize(totals)
    start, end = (totals.agg(agg_fn(period_col)).scalar() for agg_fn in (F.min, F.max))
    bounds = totals.select(*by, start.alias("_first"), end.alias("_last")).distinct()
    spine = bounds.select(
        *by, _explode_periods("_first", "_last", granularity).alias(period_col)
    )
    measures = [
        total(name).alias(name) for name in totals.columns if name not in spine.columns
    ]
    return (
        totals.unionByName(spine, allowMissingColumns=True)
        .groupBy(*by, period_col)
        .agg(*measures)
    )


def compare_periods(
    monthly: DataFrame,
    by: Sequence[str],
    month_col: str,
    measure_col: str,
    offsets: Sequence[int],
) -> DataFrame:
    """Add ``prior_<n>``, the measure n months earlier, for each n in ``offsets``.

    Missing months inside the table's range count as 0; months before it are null.
    """
    window = Window.partitionBy(*by).orderBy(month_col)
    lag_columns = {
        f"prior_{offset}": F.lag(measure_col, offset).over(window) for offset in offsets
    }
    return fill_missing_periods(monthly, by, month_col, "month").withColumns(
        lag_columns
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    date_col: str,
    measure_col: str,
    window_days: int,
    row_count: int | None = None,
) -> DataFrame:
    """Sum a measure per group and day, adding its ``year_to_date`` and ``trailing`` sums.

    The trailing sum covers ``window_days`` calendar days ending on the row's date. With many
    groups, pass the ``row_count`` of ``df`` to bound the task size.
    """
    daily = (
        spread(df, [*by, date_col], row_count)
        .groupBy(*by, date_col)
        .agg(F.sum(measure_col).alias(measure_col))
    )
    daily = spread(daily, by, row_count)
    trailing_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - window_days, 0)
    )
    ytd_window = Window.partitionBy(*by, F.year(date_col)).orderBy(date_col)
    return daily.withColumns(
        {
            "trailing": F.sum(measure_col).over(trailing_window),
            "year_to_date": F.sum(measure_col).over(ytd_window),
        }
    )


def rolling_distinct_count(
    df: DataFrame, key: str, date_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Count distinct keys exactly over trailing windows, as ``distinct_<size>`` per calendar day.

    A key is counted from the day it occurs until its next occurrence or until it leaves the
    window. Aggregating these intervals first avoids exploding each row to every day it covers.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    gap_days = F.least(F.datediff(next_date, date_col), F.lit(max(window_sizes)))
    occurrences = df.select(key, date_col).distinct().withColumn("wait", gap_days)
    interval_counts = materialize(
        occurrences.groupBy(date_col, "wait").agg(F.count(key).alias("entries"))
    )
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1))
    )
    counts = {
        f"distinct_{size}": total("entries", F.col("age") < size)
        for size in window_sizes
    }
    daily = exploded.groupBy(F.date_add(date_col, "age").alias(date_col)).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return (
        build_date_spine(interval_counts, date_col)
        .join(daily, date_col, "left")
        .fillna(0, list(counts))
    )
