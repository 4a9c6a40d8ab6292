"""Sales KPIs: averages, return rates, discounts and value distributions."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import as_doubles, rate_or_zero, safe_divide, total
from shopmart.functions.text import trim_upper
from shopmart.operators.quantiles import summarize_distribution
from shopmart.operators.sketches import approximate_quantiles
from shopmart.plans.shop import Shop, line_totals
from shopmart.scratch import materialize
from shopmart.sources.tables import literal_rows

DISCOUNT_EDGES = tuple(map(Decimal, ("0", "0.01", "0.10", "0.20", "0.50", "1.01")))


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute buyers, average order value, basket size and repeat buyer share per year and region.

    Guest orders are included in the order metrics but excluded from buyer counts.
    """
    shop = Shop(spark, source_dir)
    orders = shop.order_sales().join(shop.regions(), "ship_country", "left")
    customer_totals = orders.groupBy("order_year", "region_name", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("net_sales").alias("net_sales"),
    )
    order_count = F.sum("orders")
    buyers = F.count("customer_id")
    repeat_buyers = F.count_if(
        F.col("customer_id").isNotNull() & (F.col("orders") >= 2)
    )
    return customer_totals.groupBy("order_year", "region_name").agg(
        order_count.alias("order_count"),
        buyers.alias("buyers"),
        safe_divide(F.sum("net_sales"), order_count).alias("net_per_order"),
        safe_divide(F.sum("units"), order_count).alias("units_per_order"),
        safe_divide(repeat_buyers, buyers).alias("repeat_buyer_share"),
    )


def return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each brand's return rate by lines, units and net sales.

    A null ``is_returned`` is treated as not returned. Lines without a brand form a null group.
    """
    shop = Shop(spark, source_dir)
    products = shop.lines().groupBy("product_id", "is_returned").agg(*line_totals())
    returned = F.col("is_returned")
    rates = {"line_rate": "line_count", "unit_rate": "units", "sales_rate": "net_sales"}
    by_brand = shop.with_product(products, trim_upper("brand").alias("brand")).groupBy(
        "brand"
    )
    return by_brand.agg(
        F.sum("line_count").alias("line_count"),
        total("line_count", where=returned).alias("returned_lines"),
        *[
            safe_divide(total(col, where=returned), F.sum(col)).alias(name)
            for name, col in rates.items()
        ],
    )


def discount_bands(
    spark: SparkSession, source_dir: str, edges: Sequence[Decimal] = DISCOUNT_EDGES
) -> DataFrame:
    """Aggregate volume, net sales and discount amount per discount band, including empty bands.

    Lower bounds are inclusive and upper bounds exclusive. Band 0 holds out-of-range rates.
    """
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError("Give two or more edges in ascending order")
    band_rows = [
        (band_no, *band)
        for band_no, band in enumerate([(None, None), *pairwise(edges)])
    ]
    bands = literal_rows(
        spark, band_rows, "band_no int, band_low double, band_high double"
    )

    band_index = sum(
        (rate_or_zero("discount_rate") >= edge).cast("int") for edge in edges
    )
    discount_amount = F.sum(F.col("gross_amount") - F.col("net_amount")).alias(
        "discount_given"
    )
    lines = (
        Shop(spark, source_dir).lines().withColumn("band_no", band_index % len(edges))
    )
    totals = lines.groupBy("band_no").agg(*line_totals(), discount_amount)
    zero_filled = bands.join(totals, "band_no", "left").fillna(0, totals.columns)
    return zero_filled.withColumns(as_doubles("net_sales", "discount_given"))


def order_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quantiles of order value.

    Returns one row per year and channel. Order value is the order's net sales; orders without
    lines have no value.
    """
    group_cols = ["order_year", "channel"]
    orders = materialize(
        Shop(spark, source_dir).order_sales().select(*group_cols, "net_sales")
    )
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    return summarize_distribution(
        orders, group_cols, "net_sales", quantiles
    ).withColumnsRenamed(
        {"count": "order_count", "mean": "mean_value", "stddev": "stddev_value"}
    )


def distribution_approx(
    spark: SparkSession, source_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate quantiles of line net amount per category using mergeable sketches.

    Each estimate is an observed net amount whose rank is within ``rank_error`` of the target
    rank. The count, minimum and maximum are exact.
    """
    shop = Shop(spark, source_dir)
    lines = shop.lines_with_product(shop.lines(), "category_id")
    lines = lines.withColumns(as_doubles("net_amount"))
    return lines.groupBy("category_id").agg(
        F.count("*").alias("line_count"),
        F.min("net_amount").alias("min_net"),
        F.max("net_amount").alias("max_net"),
        *approximate_quantiles(
            "net_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error
        ),
    )


JOBS = (
    sales_kpis,
    return_rates,
    discount_bands,
    order_value_distribution,
    distribution_approx,
)
