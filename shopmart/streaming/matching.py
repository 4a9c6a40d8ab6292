"""Streaming reconciliation of tracked purchase events against orders."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import is_in_dates
from shopmart.plans.shop import with_order_dates
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse, collect_partition_values
from shopmart.streaming.batches import (
    expand_dates,
    merge_stream,
    read_events,
    read_stream,
)

OUTCOMES = "purchase_outcomes"
SEEN_ORDERS = "streamed_orders"
_PURCHASE_COLUMNS = ("event_id", "order_id", "amount", "event_at", "event_date")
_ORDER_COLUMNS = ("order_id", "header_total", "ordered_at", "order_date", "order_month")


def match_purchases(
    purchases: DataFrame, orders: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Left join purchases to orders within ``tolerance``; add ``header_total`` and ``outcome``."""
    orders = orders.select(
        F.col("order_id").alias("matched_id"), "ordered_at", "header_total"
    )
    is_within_tolerance = F.abs(F.col("ordered_at") - F.col("event_at")) <= F.lit(
        tolerance
    )
    outcome = (
        F.when(F.col("matched_id").isNull(), "unmatched")
        .when(F.col("amount") == F.col("header_total"), "matched")
        .otherwise("amount_differs")
    )
    joined = purchases.join(
        orders, (F.col("order_id") == F.col("matched_id")) & is_within_tolerance, "left"
    )
    return joined.select(*purchases.columns, "header_total", outcome.alias("outcome"))


def _match_batch(warehouse: Warehouse, tolerance: timedelta, batch: DataFrame) -> None:
    """Recompute outcomes for dates with new purchases or within ``tolerance`` of a new order."""
    batch = materialize(batch)
    purchases = batch.where(F.col("event_id").isNotNull()).select(*_PURCHASE_COLUMNS)
    orders = batch.where(F.col("event_id").isNull()).select(*_ORDER_COLUMNS)

    candidate_dates = expand_dates(
        collect_partition_values(orders, "order_date"), tolerance, tolerance
    )
    affected_dates = collect_partition_values(purchases, "event_date") | (
        candidate_dates & warehouse.partitions(OUTCOMES)
    )
    order_dates = expand_dates(affected_dates, tolerance, tolerance)
    stored_orders = warehouse.read(
        SEEN_ORDERS, {day.replace(day=1) for day in order_dates}
    )
    outcomes = match_purchases(
        warehouse.read(OUTCOMES, affected_dates)
        .select(*_PURCHASE_COLUMNS)
        .union(purchases)
        .distinct(),
        stored_orders.union(orders)
        .where(is_in_dates("order_date", order_dates))
        .distinct(),
        tolerance,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(OUTCOMES, outcomes, affected_dates),
        lambda: warehouse.append(SEEN_ORDERS, orders),
    )


def stream_purchase_matching(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    tolerance: timedelta = timedelta(minutes=10),
    every: timedelta | None = None,
) -> DataFrame:
    """Detect tracking errors by matching each purchase event to its order.

    The outcome in ``purchase_outcomes`` is ``matched``, ``amount_differs``, or ``unmatched`` if
    no such order was placed within ``tolerance`` of the event. Orders can arrive weeks late, so
    unmatched purchases never expire: the outcome is updated when the order arrives.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = read_events(spark, source_dir, files_per_batch)
    purchases = events.where(F.col("event_type") == "purchase").select(
        *_PURCHASE_COLUMNS
    )
    orders = read_stream(spark, source_dir, "shop_orders", files_per_batch)
    orders = with_order_dates(orders).select(*_ORDER_COLUMNS)
    warehouse.declare(SEEN_ORDERS, orders.schema, "order_month")
    warehouse.declare(
        OUTCOMES, match_purchases(purchases, orders, tolerance).schema, "event_date"
    )

    combined_stream = purchases.unionByName(orders, allowMissingColumns=True)
    merge_stream(
        combined_stream,
        warehouse,
        "matching",
        partial(_match_batch, warehouse, tolerance),
        every,
    )
    return warehouse.read(OUTCOMES).drop("event_at", "event_date")


JOBS = (stream_purchase_matching,)
