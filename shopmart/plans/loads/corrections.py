"""Merge order corrections into the sales fact table.

A correction batch fully restates each order it contains, so whole orders are replaced.
An order may be deleted, restored, inserted or moved to another month. Only the monthly
partitions that lose or gain lines are rewritten.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.money import as_doubles
from shopmart.operators.history import replace_groups
from shopmart.operators.joins import (
    anti_join,
    materialize_lookup,
    broadcast_if_small,
    distinct_keys,
    fits_broadcast,
)
from shopmart.operators.partitioning import spread
from shopmart.operators.skew import has_hot_key
from shopmart.plans.shop import Shop, line_totals
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

FACT = "corrected_sales"
SUMMARY = "monthly_product_sales"
APPLIED = "applied_corrections"
LINE_COLUMNS = (
    "order_id",
    "line_id",
    "order_date",
    "product_id",
    "quantity",
    "net_amount",
)


@dataclass(frozen=True)
class _CorrectionScope:
    """The potentially affected months and the distinct order IDs of a set of corrections."""

    months: set[date]
    orders: DataFrame
    order_count: int


def get_uncorrected_sales(shop: Shop) -> DataFrame:
    """Return the original sales in the schema of the corrected sales fact table."""
    batch_no = F.lit(None).cast("int").alias("batch_no")
    return shop.sales().select(*LINE_COLUMNS, batch_no, "order_month")


def get_latest_restatements(corrections: DataFrame) -> DataFrame:
    """Return the rows with the highest batch number for each order."""
    latest_batches = corrections.groupBy("order_id").agg(
        F.max("batch_no").alias("batch_no")
    )
    return corrections.join(latest_batches, ["order_id", "batch_no"])


def _create_fact_if_missing(shop: Shop, warehouse: Warehouse) -> None:
    if FACT not in warehouse:
        line_count = shop.row_count("order_lines")
        warehouse.replace(FACT, get_uncorrected_sales(shop), "order_month", line_count)
        warehouse.publish(applied_batches=[], stale_months=[])


def _get_pending_corrections(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Create the fact table if it is missing and return the restatements not yet applied."""
    corrections = shop.corrections().select(
        *LINE_COLUMNS, "batch_no", "order_month", "is_deleted"
    )
    warehouse.declare(APPLIED, corrections.schema)
    _, pending = run_concurrently(
        shop.spark,
        lambda: _create_fact_if_missing(shop, warehouse),
        lambda: _filter_pending_restatements(corrections, warehouse),
    )
    return pending


def _filter_pending_restatements(
    corrections: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return restatements that contain new rows; ``is_new`` is false for rows already applied.

    Late-arriving rows are combined with their batch's earlier rows for the same order, unless a
    higher-numbered batch has since been applied to that order.
    """
    pending = corrections.withColumn("is_new", F.lit(True))
    if warehouse.is_blank(APPLIED):
        return materialize(pending)

    new_rows = anti_join(pending, warehouse.read(APPLIED), ["batch_no", "line_id"])
    order_ids = materialize_lookup(new_rows.select("order_id").distinct())
    latest_applied = get_latest_restatements(
        warehouse.read(APPLIED).join(order_ids, "order_id", "semi")
    )
    combined = materialize(
        new_rows.unionByName(latest_applied.withColumn("is_new", F.lit(False)))
    )
    versions = combined.groupBy("order_id", "batch_no").agg(
        F.bool_or("is_new").alias("has_new_rows"),
        (~F.bool_and("is_new")).alias("is_in_force"),
    )
    window = Window.partitionBy("order_id").orderBy(F.desc("batch_no"))
    superseding_count = F.count_if("is_in_force").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pending_versions = versions.withColumn(
        "is_due", F.col("has_new_rows") & (superseding_count == 0)
    ).where("is_due")
    return materialize(
        combined.join(pending_versions, ["order_id", "batch_no"], "semi")
    )


def _get_scope_by_batch(
    fact: DataFrame, corrections: DataFrame
) -> dict[int, _CorrectionScope]:
    """Return each batch's scope in batch order, scanning the fact table's order IDs once."""
    orders = materialize(corrections.select("order_id", "batch_no").distinct())
    order_counts = dict(orders.groupBy("batch_no").count().collect())
    order_lookup = broadcast_if_small(orders, sum(order_counts.values()))
    # If the corrected orders can be broadcast, filter out unaffected lines before any shuffle.
    if fits_broadcast(sum(order_counts.values())):
        fact = fact.join(order_lookup, "order_id", "left_semi")
    order_months = (
        corrections.where(~F.col("is_deleted"))
        .select("order_id", "order_month", F.col("batch_no").alias("placed_by"))
        .unionByName(fact.select("order_id", "order_month"), allowMissingColumns=True)
        .distinct()
    )
    is_visible_to_batch = F.col("placed_by").isNull() | (
        F.col("placed_by") <= F.col("batch_no")
    )
    affected = order_months.join(order_lookup, "order_id").where(is_visible_to_batch)
    batch_months = affected.select("batch_no", "order_month").distinct().collect()
    return {
        batch_no: _CorrectionScope(
            {month for row_batch_no, month in batch_months if row_batch_no == batch_no},
            orders.where(F.col("batch_no") == batch_no).select("order_id"),
            order_count,
        )
        for batch_no, order_count in sorted(order_counts.items())
    }


def _rewrite_months(
    warehouse: Warehouse,
    corrections: DataFrame,
    batches: Collection[int],
    scope: _CorrectionScope,
) -> None:
    """Merge corrections and record them as applied. Each order must appear in only one batch."""
    orders = broadcast_if_small(scope.orders, scope.order_count)
    new_lines = corrections.where(~F.col("is_deleted"))
    existing_lines = warehouse.read(FACT, scope.months)
    row_count = existing_lines.count()
    if not fits_broadcast(scope.order_count) and not has_hot_key(
        existing_lines, "order_id"
    ):
        existing_lines = spread(existing_lines, ["order_id"], row_count)
    merged_lines = replace_groups(existing_lines, orders, new_lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(
            FACT, merged_lines, scope.months, row_count
        ),
        lambda: warehouse.append(APPLIED, corrections.where("is_new")),
    )
    applied_batches = {*warehouse.progress["applied_batches"], *batches}
    stale_months = {
        *warehouse.progress["stale_months"],
        *map(date.isoformat, scope.months),
    }
    warehouse.publish(
        applied_batches=sorted(applied_batches), stale_months=sorted(stale_months)
    )


def refresh_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new correction batches into ``corrected_sales`` one at a time and return the table.

    Each batch is published together with its rows in ``applied_corrections``, so an interrupted
    run resumes at the next batch and redelivered rows are skipped. Batches may arrive in parts
    and out of order. ``batch_no`` identifies the batch that wrote each line.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pending = _get_pending_corrections(Shop(spark, source_dir), warehouse)
    for batch_no, scope in _get_scope_by_batch(warehouse.read(FACT), pending).items():
        _rewrite_months(
            warehouse, pending.where(F.col("batch_no") == batch_no), [batch_no], scope
        )
    return warehouse.read(FACT).drop("order_month")


def _merge_pending_batches(warehouse: Warehouse, pending: DataFrame) -> None:
    """Merge all pending batches in one step, skipping versions superseded by a later batch."""
    batches = [row.batch_no for row in pending.select("batch_no").distinct().collect()]
    if batches:
        latest = materialize(get_latest_restatements(pending))
        scopes = _get_scope_by_batch(warehouse.read(FACT), latest).values()
        months = {month for scope in scopes for month in scope.months}
        orders = distinct_keys(latest, ["order_id"])
        order_count = sum(scope.order_count for scope in scopes)
        _rewrite_months(
            warehouse, latest, batches, _CorrectionScope(months, orders, order_count)
        )


def _summarize(lines: DataFrame, refreshed: bool, row_count: int) -> DataFrame:
    lines = spread(lines, ["order_month", "product_id"], row_count)
    line_count, units, net_sales = line_totals()
    order_count = F.count_distinct("order_id").alias("order_count")
    return lines.groupBy("order_month", "product_id").agg(
        line_count, order_count, units, net_sales, F.lit(refreshed).alias("refreshed")
    )


def refresh_aggregate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply pending corrections, incrementally refresh ``monthly_product_sales`` and return it.

    Only months whose lines have changed since the last refresh are recomputed, whether this
    job or :func:`refresh_fact` changed them. Recomputed rows are flagged as ``refreshed``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    pending = _get_pending_corrections(Shop(spark, source_dir), warehouse)
    if SUMMARY not in warehouse:
        lines = warehouse.read(FACT)
        row_count = lines.count()
        warehouse.replace(
            SUMMARY, _summarize(lines, False, row_count), "order_month", row_count
        )
        warehouse.publish(stale_months=[])
    _merge_pending_batches(warehouse, pending)
    if stale_months := set(map(date.fromisoformat, warehouse.progress["stale_months"])):
        lines = warehouse.read(FACT, stale_months)
        row_count = lines.count()
        warehouse.replace_partitions(
            SUMMARY, _summarize(lines, True, row_count), stale_months, row_count
        )
        warehouse.publish(stale_months=[])
    return warehouse.read(SUMMARY).withColumns(as_doubles("net_sales"))


JOBS = (refresh_fact, refresh_aggregate)
