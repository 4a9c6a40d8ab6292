"""Low-latency sales metrics using Spark's state store, bounded by a watermark."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import format_duration, timestamp_literal, to_instant
from shopmart.functions.money import as_doubles
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse
from shopmart.streaming.batches import (
    add_to_totals,
    merge_stream,
    read_events,
    filter_new_events,
)
from shopmart.streaming.totals import WINDOW_KEYS, aggregate_sales_by_window

LIVE_SALES = "live_sales"
IDS = "live_purchase_ids"


def deduplicate_stream(
    events: DataFrame, timestamp_col: str, delay: timedelta
) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row in the first batch that contains it.

    A row stays in state until the latest timestamp is ``delay`` ahead of it, and is dropped if it
    arrives after that. Unlike ``dropDuplicates``, an aggregation combines duplicates before the
    shuffle, so a burst of redeliveries does not skew a single task.
    """
    return (
        events.withColumns(
            {
                "_instant": to_instant(timestamp_col),
                "_batch_time": F.current_timestamp(),
            }
        )
        .withWatermark("_instant", format_duration(delay))
        .groupBy("_instant", *events.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .select(events.columns)
    )


def _count_purchases(
    warehouse: Warehouse, duration: timedelta, delay: timedelta, batch: DataFrame
) -> None:
    """Add new purchases to the totals, checking rows behind the watermark against stored IDs."""
    batch = materialize(batch)
    prev_max_received_at = timestamp_literal(warehouse.progress.get("live_clock"))
    is_late = F.coalesce(
        F.col("received_at") + F.lit(delay) <= prev_max_received_at, F.lit(False)
    )
    max_received_at = F.greatest(F.max("received_at"), prev_max_received_at).cast(
        "string"
    )
    warehouse.progress["live_clock"], has_late_rows = batch.agg(
        max_received_at, F.bool_or(is_late)
    ).first()
    new_purchases = batch.where(F.col("is_first") & ~is_late)
    if has_late_rows:
        late_purchases = batch.where(~F.col("is_first") & is_late)
        new_purchases = new_purchases.unionByName(
            filter_new_events(late_purchases, warehouse, IDS)
        )
    windowed_sales = aggregate_sales_by_window(new_purchases, duration)
    run_concurrently(
        warehouse.spark,
        lambda: add_to_totals(warehouse, LIVE_SALES, windowed_sales, WINDOW_KEYS),
        lambda: warehouse.append(IDS, new_purchases),
    )


def stream_live_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    duration: timedelta = timedelta(minutes=15),
    delay: timedelta = timedelta(days=1),
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain purchase count and value per short window in ``live_sales`` for a sales dashboard.

    Each purchase is counted once, regardless of device clock skew. Spark's state store
    deduplicates events that the collector received within the last ``delay``, so a batch reads
    stored purchases only if it contains older events.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    purchases = (
        read_events(spark, source_dir, files_per_batch)
        .where(F.col("event_type") == "purchase")
        .select("event_id", "event_date", "event_at", "received_at", "amount")
    )
    warehouse.declare(
        LIVE_SALES, aggregate_sales_by_window(purchases, duration).schema, "month"
    )
    warehouse.declare(
        IDS, purchases.select("event_id", "event_date").schema, "event_date"
    )
    deduplicated = deduplicate_stream(purchases, "received_at", delay).withColumn(
        "is_first", F.lit(True)
    )
    combined_stream = deduplicated.union(purchases.withColumn("is_first", F.lit(False)))
    merge_batch = partial(_count_purchases, warehouse, duration, delay)
    merge_stream(combined_stream, warehouse, "live_sales", merge_batch, every)
    return (
        warehouse.read(LIVE_SALES)
        .drop("month")
        .withColumns(as_doubles("purchase_value"))
    )


JOBS = (stream_live_sales,)
