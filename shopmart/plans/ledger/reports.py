"""Trade ledger sales reports. All lines are included; unmatched keys appear as ``Unknown``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import month_of
from shopmart.functions.money import total
from shopmart.operators.dimensions import UNKNOWN
from shopmart.operators.olap import compute_subtotals
from shopmart.operators.skew import join_salted_lookups
from shopmart.plans.ledger.star_schema import (
    read_geography,
    read_ledger_lines,
    ledger_net_amount,
    read_ledger_orders,
    aggregate_order_totals,
)
from shopmart.sources.tables import read_table


def _with_region(entities: DataFrame, source_dir: str, key: str) -> DataFrame:
    """Map (entity key, nation key) rows to ``key`` and ``region`` columns."""
    nations = read_geography(entities.sparkSession, source_dir)
    return (
        entities.toDF(key, "nation_key")
        .join(nations, "nation_key")
        .select(key, "region")
    )


def _orders_with_region(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = read_table(spark, source_dir, "customer").select(
        "c_custkey", "c_nationkey"
    )
    regions = _with_region(customers, source_dir, "customer_key")
    return read_ledger_orders(spark, source_dir).join(regions, "customer_key", "left")


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order count, units and net sales by customer region and month.

    Lines are pre-aggregated by order before the join, which reduces the shuffle and leaves one
    row per order. Lines without a dated order are grouped under a null month.
    """
    orders = aggregate_order_totals(read_ledger_lines(spark, source_dir)).join(
        _orders_with_region(spark, source_dir), "order_id", "left"
    )
    return (
        orders.fillna(UNKNOWN, ["region"])
        .groupBy("region", month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("net_amount").cast("double").alias("net_sales"),
        )
    )


def supplier_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales between regions and by product category over four grouping sets.

    The sets are (supplier region, customer region), (supplier region, category), (category)
    and the grand total. A matched product with no category keeps its null category.
    """
    suppliers = read_table(spark, source_dir, "supplier").select(
        "s_suppkey", "s_nationkey"
    )
    supplier_regions = _with_region(suppliers, source_dir, "supplier_key")
    order_regions = _orders_with_region(spark, source_dir).select("order_id", "region")
    parts = read_table(spark, source_dir, "part").select(
        "p_partkey", F.struct("p_type")
    )
    lookups = {
        "order_id": order_regions.toDF("order_id", "customer_region"),
        "supplier_key": supplier_regions.toDF("supplier_key", "supplier_region"),
        "product_key": parts.toDF("product_key", "part"),
    }
    group_columns = ["supplier_region", "customer_region", "category"]
    base_aggregates = (
        join_salted_lookups(read_ledger_lines(spark, source_dir), lookups, "row_no")
        .fillna(UNKNOWN, ["supplier_region", "customer_region"])
        .withColumn("category", F.nvl2("part", "part.p_type", F.lit(UNKNOWN)))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("lines"), F.sum(ledger_net_amount()).alias("net"))
    )
    return compute_subtotals(
        base_aggregates,
        group_columns,
        measures={
            "line_count": total("lines"),
            "net_sales": total("net").cast("double"),
        },
        sets=[
            ["supplier_region", "customer_region"],
            ["supplier_region", "category"],
            ["category"],
            [],
        ],
    )


JOBS = (sales_summary, supplier_grouping_sets)
