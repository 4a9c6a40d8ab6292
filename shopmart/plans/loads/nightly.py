"""Nightly refresh: build three tables in sequence, reconcile them and publish atomically."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.money import as_doubles
from shopmart.operators.history import lookup_as_of
from shopmart.operators.quality import reconcile
from shopmart.plans.loads.corrections import LINE_COLUMNS, get_latest_restatements
from shopmart.plans.loads.customers import build_customer_history
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

SOURCES = ("order_lines", "shop_orders", "order_corrections", "customer_changes")
HISTORY = "segment_history"
FACT = "segment_sales"
SUMMARY = "monthly_segment_sales"


class ReconciliationError(RuntimeError):
    """Raised when the summary does not reconcile with the fact table, which blocks publishing."""


def staging_name(table: str) -> str:
    """Return the staging table name used until the whole refresh is published."""
    return f"{table}_draft"


def segment_sales(shop: Shop, customer_history: DataFrame) -> DataFrame:
    """Return corrected sales with each customer's segment as of the order date.

    The restated-order filter and the segment lookup are applied to the order headers, so the
    order lines, by far the largest table, are joined only once.
    """
    orders = shop.orders().select(
        "order_id", "customer_id", "order_date", "order_month"
    )
    restated = materialize(
        get_latest_restatements(shop.corrections())
        .select(*LINE_COLUMNS, "order_month", "is_deleted")
        .join(orders.select("order_id", "customer_id"), "order_id", "left")
    )

    def with_segment(df: DataFrame) -> DataFrame:
        non_deleted_versions = customer_history.where(~F.col("is_deleted"))
        return lookup_as_of(
            df, non_deleted_versions, ["customer_id"], "order_date", ["segment"]
        )

    restated_ids = restated.select("order_id").distinct()
    unchanged_orders = with_segment(orders).join(restated_ids, "order_id", "left_anti")
    unchanged_lines = shop.join_by_order(shop.lines(by_order=True), unchanged_orders)
    restated_lines = with_segment(restated.where(~F.col("is_deleted")))
    columns = [*LINE_COLUMNS, "customer_id", "segment", "order_month"]
    return unchanged_lines.select(columns).union(restated_lines.select(columns))


def summarize(fact: DataFrame) -> DataFrame:
    """Aggregate order count, distinct buyers, units and net sales by month and segment."""
    orders = fact.groupBy("order_month", "segment", "customer_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("net_amount").alias("net_sales")
    )
    return orders.groupBy("order_month", "segment").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("units").alias("units"),
        F.sum("net_sales").alias("net_sales"),
    )


def reconcile_summary(summary: DataFrame, fact: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless monthly units and net sales exactly match ``fact``."""
    lines = fact.withColumnsRenamed({"quantity": "units", "net_amount": "net_sales"})
    comparison = reconcile(summary, lines, ["order_month"], ["units", "net_sales"])
    if mismatches := comparison.where(F.col("outcome") != "match").collect():
        raise ReconciliationError(f"The summary differs from the fact: {mismatches}")


def _refresh_stale_tables(
    shop: Shop, warehouse: Warehouse, stale_tables: dict[str, int]
) -> None:
    """Rebuild ``stale_tables``, given as a mapping of table name to source fingerprint."""

    def stage_table(
        table: str, build: Callable[[], DataFrame], partition_by: str | None
    ) -> DataFrame:
        """Stage a stale table, reusing an interrupted run's output if its sources are unchanged."""
        if table not in stale_tables:
            return warehouse.read(table)
        staging_table = staging_name(table)
        if (
            staging_table not in warehouse
            or warehouse.progress.get(staging_table) != stale_tables[table]
        ):
            warehouse.replace(staging_table, build(), partition_by)
            warehouse.publish(**{staging_table: stale_tables[table]})
        return warehouse.read(staging_table)

    customer_history = stage_table(
        HISTORY, lambda: build_customer_history(shop.table("customer_changes")), None
    )
    fact = stage_table(
        FACT, lambda: segment_sales(shop, customer_history), "order_month"
    )
    summary = stage_table(SUMMARY, lambda: summarize(fact), None)
    reconcile_summary(summary, fact)
    for table in stale_tables:
        warehouse.rename(staging_name(table), table)
    warehouse.publish(**stale_tables)


def nightly_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh customer history, corrected sales and their summary; return the summary.

    The tables are ``segment_history``, ``segment_sales`` and ``monthly_segment_sales``. They
    are built as staging tables and atomically replace the published tables only if the summary
    reconciles with the fact table. Completed staging tables survive an interrupted run, and a
    table is not rebuilt if its source extracts are unchanged.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    changes_fingerprint, sources_fingerprint = run_concurrently(
        spark, lambda: shop.stamp(["customer_changes"]), lambda: shop.stamp(SOURCES)
    )
    fingerprints = {
        HISTORY: changes_fingerprint,
        FACT: sources_fingerprint,
        SUMMARY: sources_fingerprint,
    }
    if stale_tables := {
        table: fp
        for table, fp in fingerprints.items()
        if warehouse.progress.get(table) != fp
    }:
        _refresh_stale_tables(shop, warehouse, stale_tables)
    return warehouse.read(SUMMARY).withColumns(as_doubles("net_sales"))


JOBS = (nightly_refresh,)
