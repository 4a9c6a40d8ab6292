"""Precompute the steps most reports share: deduplicating lines and joining them to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.plans.shop import (
    ORDER_COLUMNS,
    PREPARED_LINES,
    PREPARED_ORDERS,
    SALES_SOURCES,
    Shop,
    line_totals,
)
from shopmart.sources.files import Folder
from shopmart.sources.warehouse import Warehouse


def _write_prepared_sales(shop: Shop, warehouse: Warehouse) -> None:
    lines = shop.lines_with_order(shop.lines(by_order=True), "left").drop("order_year")
    warehouse.replace(
        PREPARED_LINES, lines, "order_month", shop.row_count("order_lines")
    )

    sales = warehouse.read(PREPARED_LINES).where(F.col("order_month").isNotNull())
    orders = (
        shop.spread_by_order(sales)
        .groupBy("order_id", *ORDER_COLUMNS)
        .agg(*line_totals())
    )
    orders = orders.select(
        "order_id", "line_count", "units", "net_sales", *ORDER_COLUMNS
    )
    warehouse.replace(
        PREPARED_ORDERS, orders, "order_month", shop.row_count("shop_orders")
    )


def prepare_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize line-level and order-level sales for reports and return monthly totals.

    A report on the raw extracts shuffles all order lines twice. With ``warehouse_dir`` as its
    source directory, it gets the same result by scanning only the monthly partitions it needs.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source_version = {
        "source_dir": Folder(spark, shop.source_dir).full_path(),
        "stamp": shop.stamp(SALES_SOURCES),
    }
    if warehouse.progress.get("sales_prepared_from") != source_version:
        _write_prepared_sales(shop, warehouse)
        warehouse.publish(sales_prepared_from=source_version)
    orders_by_month = warehouse.read(PREPARED_ORDERS).groupBy("order_month")
    return orders_by_month.agg(
        F.count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        F.sum("net_sales").cast("double").alias("net_sales"),
    )


JOBS = (prepare_sales,)
