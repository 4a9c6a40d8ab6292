"""Customer tables: current state (SCD type 1), history (SCD type 2) and closed account erasure."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.operators import history
from shopmart.operators.dimensions import UNKNOWN_KEY
from shopmart.operators.joins import anti_join, materialize_lookup, broadcast_if_small
from shopmart.operators.quality import deduplicate
from shopmart.operators.skew import join_lookup
from shopmart.plans.loads.runs import Delivery, split_by_arrival_year
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.upserts import KeyedTable
from shopmart.sources.warehouse import Warehouse, collect_partition_values

logger = logging.getLogger(__name__)

CURRENT = "current_customers"
HISTORY = "customer_history"
CHANGE_LOG = "customer_change_log"
ACCOUNTS = "accounts"
ACCOUNT_ORDERS = "account_orders"

TRACKED_COLUMNS = ("segment", "country_code", "is_deleted")
CHANGE_ORDER = ("effective_on", "change_id")


def build_customer_history(changes: DataFrame) -> DataFrame:
    """Build SCD type 2 history from customer change records."""
    return history.build_scd2(changes, ["customer_id"], TRACKED_COLUMNS, *CHANGE_ORDER)


def _customer_id_lookup(df: DataFrame) -> DataFrame:
    return materialize_lookup(df.select("customer_id").distinct())


def _accounts_to_changes(accounts: DataFrame) -> DataFrame:
    defaults = {
        "is_deleted": F.lit(False),
        "effective_on": F.lit(None).cast("date"),
        "change_id": F.lit(None).cast("bigint"),
    }
    registrations = accounts.withColumns(defaults)
    return registrations.select(
        "customer_id", "customer_name", *TRACKED_COLUMNS, *CHANGE_ORDER
    )


def _upsert_registrations(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Insert new accounts and backfill names where changes arrived before the registration."""
    combined = current.withColumn("is_stored", F.lit(True)).unionByName(
        _accounts_to_changes(accounts).withColumn("is_stored", F.lit(False))
    )
    merged = combined.groupBy("customer_id").agg(
        F.min_by("customer_name", "is_stored").alias("customer_name"),
        F.max_by(F.struct(*TRACKED_COLUMNS, *CHANGE_ORDER), "is_stored").alias("state"),
    )
    return merged.select("customer_id", "customer_name", "state.*")


def _upsert_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    return history.apply_scd1(
        current, changes.drop("recorded_at"), ["customer_id"], CHANGE_ORDER
    )


def apply_scd1(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest change into ``current_customers`` and return the table.

    Changes are ordered by effective date, regardless of when they were recorded. Accounts that
    appear only in the change feed are inserted without a name; closed accounts are soft-deleted.
    Only new files are read, and only changed customers are written.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    accounts = Delivery(shop, "shop_customers", warehouse, CURRENT)
    changes = Delivery(shop, "customer_changes", warehouse, CURRENT)
    current = KeyedTable(warehouse, CURRENT, ["customer_id"])
    current.declare(_accounts_to_changes(accounts.rows).schema)
    for delivery, merge in (
        (accounts, _upsert_registrations),
        (changes, _upsert_changes),
    ):
        if delivery:
            existing = current.read(_customer_id_lookup(delivery.rows))
            current.upsert(merge(existing, delivery.rows).subtract(existing))
            delivery.mark_loaded()
            warehouse.publish()
    return (
        current.read()
        .drop("effective_on")
        .withColumnRenamed("change_id", "last_change_id")
    )


def _merge_changes(
    batch: DataFrame, history_table: KeyedTable, warehouse: Warehouse
) -> None:
    """Rebuild history for only the customers in ``batch`` and append to the change log."""
    changes = materialize(batch.distinct())
    prior_changes = warehouse.read(CHANGE_LOG).join(
        _customer_id_lookup(changes), "customer_id", "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        lambda: history_table.upsert(
            build_customer_history(prior_changes.unionByName(changes))
        ),
        lambda: warehouse.append(CHANGE_LOG, changes),
    )
    warehouse.publish()


def maintain_customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge newly recorded changes into the SCD type 2 table ``customer_history`` and return it.

    A backlog is merged in one batch per ``recorded_at`` year. Raw changes are retained in
    ``customer_change_log`` because a backdated change can turn a previous no-op change into
    the start of a new version.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(Shop(spark, source_dir), "customer_changes", warehouse, HISTORY)
    changes = delivery.rows
    history_table = KeyedTable(warehouse, HISTORY, ["customer_id"])
    warehouse.declare(CHANGE_LOG, changes.schema)
    history_table.declare(build_customer_history(changes).schema)

    if delivery:
        if not warehouse.is_blank(CHANGE_LOG):
            changes = anti_join(
                changes.distinct(), warehouse.read(CHANGE_LOG), ["change_id"]
            )
        for batch in split_by_arrival_year(changes, "recorded_at"):
            _merge_changes(batch, history_table, warehouse)
        delivery.mark_loaded()
        warehouse.publish()
    return history_table.read()


def erase_accounts(warehouse: Warehouse, closed_ids: DataFrame) -> bool:
    """Delete accounts in ``closed_ids``, anonymise their orders and return whether any matched."""
    closed_count = closed_ids.count()
    closed_ids = broadcast_if_small(
        closed_ids.withColumn("is_closed", F.lit(True)), closed_count
    )
    orders = warehouse.read(ACCOUNT_ORDERS).where(~F.col("erased"))
    affected_orders = join_lookup(
        orders, closed_ids, "customer_id", "order_id", "semi", row_count=closed_count
    )
    months = collect_partition_values(affected_orders, "order_month")
    accounts = warehouse.read(ACCOUNTS)
    if not months and accounts.join(closed_ids, "customer_id", "left_semi").isEmpty():
        return False

    is_open = F.col("is_closed").isNull()
    orders = warehouse.read(ACCOUNT_ORDERS, months)
    flagged_orders = join_lookup(
        orders, closed_ids, "customer_id", "order_id", row_count=closed_count
    )
    anonymised = flagged_orders.withColumns(
        {
            "customer_id": F.when(is_open, F.col("customer_id")).otherwise(UNKNOWN_KEY),
            "buyer_note": F.when(is_open, F.col("buyer_note")),
            "erased": F.col("erased") | ~is_open,
        }
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            ACCOUNTS, accounts.join(closed_ids, "customer_id", "left_anti")
        ),
        lambda: warehouse.replace_partitions(ACCOUNT_ORDERS, anonymised, months),
    )
    return True


def _copy_accounts(shop: Shop, warehouse: Warehouse) -> None:
    orders = (
        shop.orders()
        .drop("order_date", "order_year")
        .withColumn("erased", F.lit(False))
    )
    run_concurrently(
        shop.spark,
        lambda: warehouse.replace(ACCOUNTS, shop.table("shop_customers")),
        lambda: warehouse.replace(ACCOUNT_ORDERS, orders, "order_month"),
    )


def erase_closed_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase closed accounts' personal data from warehouse tables and return the stored orders.

    Closed accounts are deleted from ``accounts``. In ``account_orders``, their customer ID and
    buyer note are redacted but amounts are retained, so sales totals do not change.

    Intermediate copies written and replaced by this run are deleted from disk, even on failure.
    Files from earlier runs are not deleted: once replaced, they are listed by
    ``Warehouse.unused_folders``, and the job warns that they still need retention cleanup.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    changes = shop.table("customer_changes").select(
        "customer_id", "is_deleted", *CHANGE_ORDER
    )
    closed_ids = deduplicate(changes, ["customer_id"], CHANGE_ORDER).where("is_deleted")
    closed_ids = materialize(closed_ids.select("customer_id"))
    try:
        if ACCOUNTS not in warehouse:
            _copy_accounts(shop, warehouse)
            erase_accounts(warehouse, closed_ids)
            warehouse.publish()
        elif erase_accounts(warehouse, closed_ids):
            warehouse.publish()
            logger.warning(
                "Erased data remains in the unused folders of %s", warehouse.path
            )
    finally:
        warehouse.discard_own_leftovers()
    return warehouse.read(ACCOUNT_ORDERS).select(
        "order_id", "customer_id", "ordered_at", "header_total", "buyer_note", "erased"
    )


JOBS = (apply_scd1, maintain_customer_history, erase_closed_accounts)
