"""Forecast weekly demand per category.

A single category's weekly sales are too noisy to estimate seasonality, so seasonal factors come
from shop-wide sales and each category contributes only its share of recent sales.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide, total
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

FORECAST_TABLE = "demand_forecast"
_BASE_WEEKS = 8
_WEEKS_PER_YEAR = 52
_SHARE_HALF_LIFE_WEEKS = 26


def _compute_seasonal_factors(weekly_totals: DataFrame) -> DataFrame:
    """Compute each week's seasonal factor: prior-year sales relative to those years' baselines."""
    season_week = F.pmod(F.col("week") + _BASE_WEEKS, _WEEKS_PER_YEAR) - _BASE_WEEKS
    aligned_weeks = weekly_totals.withColumns(
        {"year": F.col("week") - season_week, "week": season_week}
    )
    year_window = Window.partitionBy("year")
    base_units = F.when(F.col("week") < 0, F.col("units"))
    # Exclude years missing sales in any baseline week, as they would inflate the factors.
    full_years = aligned_weeks.withColumns(
        {
            "base": F.avg(base_units).over(year_window),
            "base_weeks": F.count(base_units).over(year_window),
        }
    ).where(F.col("base_weeks") == _BASE_WEEKS)
    return full_years.groupBy("week").agg(
        safe_divide(F.sum("units"), F.sum("base")).alias("factor")
    )


def _forecast_weekly_units(history: DataFrame, weeks: int) -> DataFrame:
    """Forecast units per category from week 0 onward, given ``units`` for earlier weeks."""
    # Average on a square-root scale to dampen outliers such as one-off bulk orders.
    decay_weight = F.pow(0.5, -F.col("week") / _SHARE_HALF_LIFE_WEEKS)
    level = F.sum(decay_weight * F.sqrt(F.greatest("units", F.lit(0)))) ** 2
    baseline = total("units", where=F.col("week") >= -_BASE_WEEKS) / _BASE_WEEKS
    category_stats = history.groupBy("category_id").agg(
        baseline.alias("baseline_units"), level.alias("level")
    )
    weekly_totals = history.groupBy("week").agg(F.sum("units").alias("units"))
    units_per_level = weekly_totals.agg(safe_divide(baseline, level)).scalar()
    expected_units = F.col("level") * units_per_level * F.coalesce("factor", F.lit(1.0))
    return (
        category_stats.withColumn(
            "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
        )
        .join(_compute_seasonal_factors(weekly_totals), "week", "left")
        .withColumn("forecast_units", F.greatest(expected_units, F.lit(0.0)))
    )


def forecast_demand(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 11, 4),
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly units per category from ``as_of`` and write them to ``demand_forecast``.

    For evaluation, each row includes actual units and a naive baseline: the mean of the eight
    weeks before ``as_of``.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    week_offset = (
        F.floor(F.datediff("order_date", F.lit(as_of)) / 7).cast("int").alias("week")
    )
    sales = shop.lines_with_product(shop.sales(), "category_id").dropna(
        subset="category_id"
    )
    weekly_sales = materialize(
        sales.groupBy("category_id", week_offset).agg(F.sum("quantity").alias("units"))
    )
    forecast = _forecast_weekly_units(weekly_sales.where(F.col("week") < 0), weeks)
    forecast_with_actuals = forecast.join(
        weekly_sales, ["category_id", "week"], "left"
    ).select(
        "category_id",
        F.date_add(F.lit(as_of), 7 * F.col("week")).alias("week_start"),
        F.coalesce("units", F.lit(0)).alias("actual_units"),
        "baseline_units",
        "forecast_units",
    )
    warehouse.replace(FORECAST_TABLE, forecast_with_actuals)
    warehouse.publish(forecast_as_of=as_of.isoformat())
    return warehouse.read(FORECAST_TABLE)


JOBS = (forecast_demand,)
