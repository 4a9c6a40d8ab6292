"""Multidimensional sales reports: star schema queries, rollups, cubes and crosstabs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName
from shopmart.functions.dates import quarter_of
from shopmart.functions.money import as_doubles, total
from shopmart.functions.text import trim_upper
from shopmart.operators import star
from shopmart.operators.olap import crosstab, drill_across, compute_subtotals
from shopmart.plans.shop import ORDER_COLUMNS, Shop, in_years
from shopmart.sources.tables import literal_rows

ONLINE_HOUSEHOLDS_2024 = MappingProxyType(
    {
        "order_year": 2024,
        "channel": ("web", "app"),
        "segment": ("CONSUMER", "FAMILY", "PREMIUM"),
    }
)


def _extract_order_predicate(where: Mapping[str, Any]) -> Column | None:
    """Return the part of a row filter that can be pushed down to the order headers, if any."""
    filter_cols = [name for name in (*ORDER_COLUMNS, "order_year") if name in where]
    conditions = [
        star.build_filter_condition(name, where[name]) for name in filter_cols
    ]
    years = star.normalize_filter_values(where.get("order_year"))
    if years and all(isinstance(year, int) for year in years):
        conditions.append(in_years(min(years), max(years)))
    return reduce(and_, conditions) if conditions else None


def _sum_as_double(amounts: ColumnOrName) -> Column:
    return F.sum(amounts).cast("double")


def build_sales_star(shop: Shop, order_filter: Column | None = None) -> star.StarSchema:
    """Build a sales star schema over raw extracts, with customer, product and region dimensions."""
    key_sources = dict.fromkeys(["order_id", "product_id"], shop.table("order_lines"))
    if not shop.has_huge_order():
        key_sources["customer_id"] = shop.table("shop_orders")
    customers = shop.table("shop_customers").select(
        "customer_id", "segment", "country_code"
    )
    products = shop.table("shop_products").select(
        "product_id",
        "sku",
        "product_name",
        "category_id",
        trim_upper("brand").alias("brand"),
    )
    return star.StarSchema(
        fact=shop.sales(order_filter).withColumn(
            "quarter_start", quarter_of("order_month")
        ),
        dimensions={
            "customer_id": customers,
            "product_id": products,
            "ship_country": shop.regions(),
        },
        measures={
            "line_count": star.AdditiveMeasure(F.lit(1), total),
            "order_count": star.DistinctCountMeasure("order_id"),
            "buyers": star.DistinctCountMeasure("customer_id"),
            "units": star.AdditiveMeasure("quantity"),
            "returned_lines": star.AdditiveMeasure(
                F.col("is_returned").cast("int"), total
            ),
            "gross_sales": star.AdditiveMeasure("gross_amount", _sum_as_double),
            "net_sales": star.AdditiveMeasure("net_amount", _sum_as_double),
        },
        row_id="line_id",
        keys_like=key_sources,
        row_count=shop.row_count("order_lines"),
    )


def query_star(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("quarter_start", "region_name", "brand"),
    measures: Sequence[str] = ("order_count", "buyers", "units", "net_sales"),
    where: Mapping[str, Any] = ONLINE_HOUSEHOLDS_2024,
    having: Column | str | None = "order_count >= 2",
) -> DataFrame:
    """Query sales with the given grouping columns, measures, row filter and group filter.

    The default query returns 2024 web and app sales to households by brand, quarter and
    shipping region, excluding groups with a single order.
    """
    sales_star = build_sales_star(
        Shop(spark, source_dir), _extract_order_predicate(where or {})
    )
    return star.query_star(sales_star, by, measures, where, having)


def _aggregate_order_totals(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("line_count", "units", "net_sales")]
    return orders.groupBy(*by).agg(F.count("*").alias("order_count"), *sums)


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales per day, with month, quarter, year and grand totals.

    Each order has a single date, so all measures are additive and the subtotals are computed
    from daily aggregates rather than from individual sales.
    """
    periods = ["order_year", "order_quarter", "order_month", "order_date"]
    daily = _aggregate_order_totals(
        Shop(spark, source_dir).order_sales(), ["order_date"]
    ).withColumns(
        {
            "order_year": F.year("order_date"),
            "order_quarter": F.quarter("order_date"),
            "order_month": F.trunc("order_date", "month"),
        }
    )
    measures = {
        "line_count": total("line_count"),
        "order_count": total("order_count"),
        "units": total("units"),
        "net_sales": total("net_sales").cast("double"),
    }
    return compute_subtotals(daily, periods, measures, "rollup")


def market_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of sales and exact distinct buyers by shipping region, segment and channel.

    Missing attributes form null groups; ``grouping_level`` distinguishes them from subtotals.
    """
    shop = Shop(spark, source_dir)
    customers = shop.table("shop_customers").select("customer_id", "segment")
    customer_totals = (
        _aggregate_order_totals(
            shop.order_sales(), ["customer_id", "ship_country", "channel"]
        )
        .join(customers, "customer_id", "left")
        .join(shop.regions(), "ship_country", "left")
    )
    measures = {
        "order_count": total("order_count"),
        "buyers": F.count_distinct("customer_id"),
        "units": total("units"),
        "net_sales": total("net_sales").cast("double"),
    }
    return compute_subtotals(
        customer_totals, ["region_name", "segment", "channel"], measures, "cube"
    )


def channel_crosstab(
    spark: SparkSession,
    source_dir: str,
    channels: Sequence[str] = ("web", "app", "phone", "marketplace"),
) -> DataFrame:
    """Pivot net sales per month and country into one column for each of ``channels``."""
    orders = Shop(spark, source_dir).order_sales()
    pivoted = crosstab(
        orders, ["order_month", "ship_country"], "channel", channels, "net_sales"
    )
    return pivoted.withColumns(as_doubles(*channels))


def distinct_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact distinct buyers and orders by category and month, at all four grouping levels.

    These counts are non-additive: an order can span categories, and a buyer can also span
    months.
    """
    shop = Shop(spark, source_dir)
    # Emit each order once overall and once per category, so row counts equal order counts.
    entries = F.posexplode(F.concat(F.array(F.lit(None)), "categories"))
    orders = (
        shop.with_order(shop.order_categories())
        .select("customer_id", "order_month", entries.alias("position", "category_id"))
        .withColumn("all_categories", (F.col("position") == 0).cast("int"))
    )
    category_cols = ["all_categories", "category_id"]
    counts = compute_subtotals(
        orders,
        by=[*category_cols, "order_month"],
        measures={
            "buyers": F.count_distinct("customer_id"),
            "order_count": F.count("*"),
        },
        sets=[[*category_cols, "order_month"], category_cols],
    )
    level = F.col("grouping_level") + 2 * F.col("all_categories")
    counts = counts.withColumn("grouping_level", level).drop("all_categories")
    # Emit a grand total row even when there are no sales.
    zero_total = literal_rows(spark, [(3, None, None, 0, 0)], counts.schema)
    return drill_across(
        [counts, zero_total], ["grouping_level", "category_id", "order_month"]
    )


JOBS = (query_star, calendar_rollup, market_cube, channel_crosstab, distinct_rollup)
