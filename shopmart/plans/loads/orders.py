"""Incrementally load order headers from newly arrived files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import day_of, month_of
from shopmart.functions.money import total
from shopmart.operators.joins import anti_join
from shopmart.plans.loads.runs import Delivery, split_by_arrival_year
from shopmart.plans.shop import Shop
from shopmart.sources.warehouse import Warehouse

ORDERS = "loaded_orders"
AUDIT = "order_load_audit"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def _build_load_audit(orders: DataFrame) -> DataFrame:
    is_late = F.col("loaded_at") > F.col("ordered_at") + F.lit(LATE_ARRIVAL_THRESHOLD)
    return orders.groupBy(
        F.year(day_of("loaded_at")).alias("load_year"), "order_month"
    ).agg(
        F.count("*").alias("added_orders"),
        F.count_if(is_late).alias("late_orders"),
        total("header_total").alias("added_total"),
    )


def _load(orders: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch of orders and its audit rows, and publish both atomically."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(ORDERS, orders),
        lambda: warehouse.append(AUDIT, _build_load_audit(orders)),
    )
    warehouse.publish()


def load_orders_incrementally(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append orders that arrived since the last run to ``loaded_orders``; return the load audit.

    A backlog is loaded in one batch per arrival year. Each order is appended to its order month
    partition, however late it arrives, without rewriting the partition's existing data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(Shop(spark, source_dir), "shop_orders", warehouse, ORDERS)
    orders = delivery.rows.withColumn("order_month", month_of("ordered_at"))
    warehouse.declare(ORDERS, orders.schema, "order_month")
    warehouse.declare(AUDIT, _build_load_audit(orders).schema)

    if delivery:
        if not warehouse.is_blank(ORDERS):
            orders = anti_join(orders, warehouse.read(ORDERS), ["order_id"])
        for batch in split_by_arrival_year(orders, "loaded_at"):
            _load(batch, warehouse)
        delivery.mark_loaded()
        warehouse.publish()

    audit = warehouse.read(AUDIT).groupBy("load_year", "order_month")
    cumulative_window = Window.partitionBy("order_month").orderBy("load_year")
    return audit.agg(
        F.sum("added_orders").alias("added_orders"),
        F.sum("late_orders").alias("late_orders"),
        F.sum("added_total").cast("double").alias("added_total"),
    ).withColumn("stored_orders", F.sum("added_orders").over(cumulative_window))


JOBS = (load_orders_incrementally,)
