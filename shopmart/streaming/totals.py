"""Incremental streaming aggregates by hour, category and customer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import day_of, format_duration, month_of
from shopmart.functions.money import as_doubles, total
from shopmart.operators.joins import broadcast_if_small
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.upserts import KeyedTable
from shopmart.sources.warehouse import Warehouse
from shopmart.streaming.batches import (
    ALLOWED_LATENESS,
    add_to_totals,
    is_late,
    merge_stream,
    read_events,
    read_stream,
    filter_new_events,
)

HOURLY_SALES_TABLE = "hourly_sales"
COUNTED_PURCHASES = "counted_purchases"
LATE_PURCHASES = "late_purchases"
CATEGORY_VIEWS = "category_views"
COUNTED_VIEWS = "counted_views"
CUSTOMER_TOTALS_TABLE = "customer_totals"

WINDOW_KEYS = ("month", "window_start", "window_end")
_HOUR = timedelta(hours=1)


def aggregate_sales_by_window(purchases: DataFrame, duration: timedelta) -> DataFrame:
    """Aggregate purchase count and value per tumbling window of ``event_at``."""
    windowed_sales = purchases.groupBy(
        F.window("event_at", format_duration(duration))
    ).agg(F.count("*").alias("purchases"), total("amount").alias("purchase_value"))
    return windowed_sales.select(
        month_of("window.start").alias("month"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "purchases",
        "purchase_value",
    )


def stream_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update ``hourly_sales`` from the event stream and return it.

    Each purchase is counted once, even if redelivered. Purchases that the collector received
    more than ``lateness`` after their event time are routed to ``late_purchases`` instead.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    purchases = (
        read_events(spark, source_dir, files_per_batch)
        .where(F.col("event_type") == "purchase")
        .select(
            "event_id", "event_date", "event_at", "received_at", "order_id", "amount"
        )
    )
    warehouse.declare(COUNTED_PURCHASES, purchases.schema, "event_date")
    warehouse.declare(LATE_PURCHASES, purchases.schema, "event_date")
    warehouse.declare(
        HOURLY_SALES_TABLE, aggregate_sales_by_window(purchases, _HOUR).schema, "month"
    )

    def merge_batch(batch: DataFrame) -> None:
        new_purchases = filter_new_events(
            batch, warehouse, COUNTED_PURCHASES, LATE_PURCHASES
        )
        on_time_purchases = new_purchases.where(~is_late(lateness))
        hourly_sales = aggregate_sales_by_window(on_time_purchases, _HOUR)
        run_concurrently(
            spark,
            lambda: add_to_totals(
                warehouse, HOURLY_SALES_TABLE, hourly_sales, WINDOW_KEYS
            ),
            lambda: warehouse.append(COUNTED_PURCHASES, on_time_purchases),
            lambda: warehouse.append(
                LATE_PURCHASES, new_purchases.where(is_late(lateness))
            ),
        )

    merge_stream(purchases, warehouse, "sales", merge_batch, every)
    return (
        warehouse.read(HOURLY_SALES_TABLE)
        .drop("month")
        .withColumns(as_doubles("purchase_value"))
    )


def _count_views_by_sliding_hour(events: DataFrame, shop: Shop) -> DataFrame:
    """Count views and cart additions per category over one-hour sliding windows.

    Pre-aggregates by product and 15-minute bucket so that hot products do not skew the join.
    """
    bucket_start = F.window("event_at", "15 minutes")["start"].alias("quarter")
    by_product = events.select(bucket_start, "product_id", "is_view").groupBy(
        "quarter", "product_id"
    )
    by_product = by_product.agg(
        F.count_if("is_view").alias("views"),
        F.count_if(~F.col("is_view")).alias("carts"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("views", "carts")]
    by_category = shop.with_product(by_product, "category_id").groupBy(
        "quarter", "category_id"
    )
    by_window = by_category.agg(*sum_exprs).groupBy(
        F.window("quarter", "1 hour", "15 minutes"), "category_id"
    )
    start = F.col("window.start")
    return by_window.agg(*sum_exprs).select(
        day_of(start).alias("day"),
        start.alias("window_start"),
        "category_id",
        "views",
        "carts",
    )


def stream_category_views(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain view and cart addition counts per category and window in ``category_views``.

    One-hour windows slide every 15 minutes. Late events are excluded. The product table is
    reloaded for each batch to pick up new products. Returns the stored counts.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    is_view = (F.col("event_type") == "view").alias("is_view")
    events = (
        read_events(spark, source_dir, files_per_batch)
        .where(F.col("event_type").isin("view", "cart") & ~is_late(lateness))
        .select("event_id", "event_date", "event_at", "product_id", is_view)
    )
    warehouse.declare(
        COUNTED_VIEWS, events.select("event_id", "event_date").schema, "event_date"
    )
    warehouse.declare(
        CATEGORY_VIEWS, _count_views_by_sliding_hour(events, shop).schema, "day"
    )

    def merge_batch(batch: DataFrame) -> None:
        new_events = filter_new_events(batch, warehouse, COUNTED_VIEWS)
        counts = _count_views_by_sliding_hour(new_events, shop)
        keys = ["day", "window_start", "category_id"]
        run_concurrently(
            spark,
            lambda: add_to_totals(warehouse, CATEGORY_VIEWS, counts, keys),
            lambda: warehouse.append(COUNTED_VIEWS, new_events),
        )

    merge_stream(events, warehouse, "category_views", merge_batch, every)
    return warehouse.read(CATEGORY_VIEWS).drop("day")


def _merge_customer_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates per customer. The result is independent of row order."""
    recency_key = F.struct("last_order_at", "last_order_id")
    return partial_totals.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        total("total_charged").alias("total_charged"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.max_by("last_channel", recency_key).alias("last_channel"),
        F.max_by("last_order_id", recency_key).alias("last_order_id"),
    )


def stream_customer_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert each customer's running totals into ``customer_totals`` from the order stream.

    A late-arriving order adds to the totals but does not overwrite the channel of a newer order.
    Each batch upserts only the customers with orders in that batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    totals = KeyedTable(warehouse, CUSTOMER_TOTALS_TABLE, ["customer_id"])
    orders = read_stream(spark, source_dir, "shop_orders", files_per_batch)
    orders = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(1).alias("order_count"),
        F.col("header_total").alias("total_charged"),
        F.col("ordered_at").alias("first_order_at"),
        F.col("ordered_at").alias("last_order_at"),
        F.col("channel").alias("last_channel"),
        F.col("order_id").alias("last_order_id"),
    )
    totals.declare(_merge_customer_totals(orders).schema)

    def merge_batch(batch: DataFrame) -> None:
        increments = materialize(_merge_customer_totals(batch))
        customer_ids = broadcast_if_small(
            increments.select("customer_id"), increments.count()
        )
        totals.upsert(
            _merge_customer_totals(totals.read(customer_ids).unionByName(increments))
        )

    merge_stream(orders, warehouse, "customer_totals", merge_batch, every)
    return totals.read().drop("last_order_id").withColumns(as_doubles("total_charged"))


JOBS = (stream_sales, stream_category_views, stream_customer_totals)
