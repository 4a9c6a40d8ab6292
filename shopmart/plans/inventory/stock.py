"""Stock levels, computed as each product's running total of movements from a zero balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import month_of
from shopmart.functions.money import safe_divide, total
from shopmart.operators.joins import anti_join, materialize_lookup
from shopmart.operators.olap import drill_across
from shopmart.plans.loads.runs import Delivery, split_by_arrival_year
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.upserts import KeyedTable
from shopmart.sources.warehouse import Warehouse

STOCK = "monthly_stock"
BOOKED = "booked_movements"
STOCK_KEYS = ("product_id", "month_start")
# ``unit_days`` is the contribution of a month's movements to the sum of its daily stock levels.
_FLOW_COLUMNS = ("units_in", "units_out", "unit_days")


def deduplicate_movements(ledger: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct movements with their ID, product, date, quantity and ``extra_columns``."""
    quantity = F.col("quantity").cast("long")
    return ledger.select(
        "movement_id", "product_id", "moved_on", quantity, *extra_columns
    ).distinct()


def _aggregate_monthly_flows(movements: DataFrame) -> DataFrame:
    quantity = F.col("quantity")
    days_left = F.datediff(F.last_day("moved_on"), "moved_on") + 1
    return movements.groupBy(
        "product_id", month_of("moved_on").alias("month_start")
    ).agg(
        total(quantity, where=quantity > 0).alias("units_in"),
        total(-quantity, where=quantity < 0).alias("units_out"),
        F.sum(quantity * days_left).alias("unit_days"),
    )


def _compute_monthly_balances(flows: DataFrame, last_month: Column) -> DataFrame:
    """Compute monthly balances per product, forward-filling gaps through ``last_month``.

    ``flows`` may contain several partial aggregates for the same product and month.
    """
    product_window = Window.partitionBy("product_id").orderBy("month_start")
    fill_until = F.coalesce(
        F.add_months(F.lead("month_start").over(product_window), -1), last_month
    )
    net_units = F.col("units_in") - F.col("units_out")
    active_months = drill_across([flows], STOCK_KEYS).withColumns(
        {"closing_units": F.sum(net_units).over(product_window), "until": fill_until}
    )
    month_series = F.posexplode(
        F.sequence("month_start", "until", F.expr("INTERVAL 1 MONTH"))
    )
    all_months = active_months.select(
        "product_id",
        *_FLOW_COLUMNS,
        "closing_units",
        month_series.alias("idle", "month_start"),
    )
    all_months = all_months.withColumns(
        {
            name: F.when(F.col("idle") == 0, F.col(name)).otherwise(0)
            for name in _FLOW_COLUMNS
        }
    )
    opening_units = F.col("closing_units") - net_units
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    mean_units = (opening_units * days_in_month + F.col("unit_days")) / days_in_month
    return all_months.select(
        *STOCK_KEYS,
        opening_units.alias("opening_units"),
        *_FLOW_COLUMNS,
        "closing_units",
        mean_units.alias("mean_units"),
        F.when(mean_units > 0, safe_divide("units_out", mean_units)).alias("turnover"),
    )


def _merge_movements(batch: DataFrame, fact: KeyedTable, warehouse: Warehouse) -> None:
    """Recompute balances for the products in ``batch`` and upsert the changed rows.

    All products are recomputed if the batch extends the table to a new month.
    """
    movements = materialize(deduplicate_movements(batch))
    flows = _aggregate_monthly_flows(movements)
    last_loaded_month = warehouse.progress.get("last_stock_month", "")
    last_month = max(
        last_loaded_month,
        movements.agg(month_of(F.max("moved_on")).cast("string")).first()[0],
    )
    affected_products = (
        materialize_lookup(flows.select("product_id").distinct())
        if last_month == last_loaded_month
        else None
    )
    existing = fact.read(affected_products)
    balances = _compute_monthly_balances(
        existing.select(flows.columns).union(flows), F.lit(last_month).cast("date")
    )
    run_concurrently(
        warehouse.spark,
        lambda: fact.upsert(balances.subtract(existing)),
        lambda: warehouse.append(BOOKED, movements),
    )
    warehouse.publish(last_stock_month=last_month)


def maintain_stock_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge newly booked movements into ``monthly_stock`` and return that table.

    The table holds each product's opening, closing and mean daily stock, plus units in and out,
    for every month since its first movement. ``turnover`` is units out divided by mean stock.
    A late-arriving movement restates its own month and all later months. A backlog is merged in
    one batch per booking year, without reprocessing earlier movements.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery(Shop(spark, source_dir), "stock_movements", warehouse, STOCK)
    ledger = delivery.rows
    fact = KeyedTable(warehouse, STOCK, STOCK_KEYS)
    warehouse.declare(BOOKED, ledger.select("movement_id").schema)
    fact.declare(
        _compute_monthly_balances(
            _aggregate_monthly_flows(deduplicate_movements(ledger)),
            F.col("month_start"),
        ).schema
    )

    if delivery:
        if not warehouse.is_blank(BOOKED):
            ledger = anti_join(
                ledger.distinct(), warehouse.read(BOOKED), ["movement_id"]
            )
        for batch in split_by_arrival_year(ledger, "booked_on"):
            _merge_movements(batch, fact, warehouse)
        delivery.mark_loaded()
        warehouse.publish()
    return fact.read().drop("unit_days")


def stock_cover(
    spark: SparkSession, source_dir: str, recent_days: int = 28
) -> DataFrame:
    """Compute days of stock cover and out-of-stock days for each product.

    The report is as of the latest order date and uses average daily sales over the trailing
    ``recent_days``. Cover is null for in-stock products with no recent sales.
    """
    shop = Shop(spark, source_dir)
    (latest_epoch_day,) = shop.orders().agg(F.max(F.unix_date("order_date"))).first()
    as_of = F.date_from_unix_date(F.lit(latest_epoch_day))
    movements = deduplicate_movements(
        shop.table("stock_movements").where(F.col("moved_on") <= as_of)
    )
    product_window = Window.partitionBy("product_id").orderBy("moved_on")
    next_movement_date = F.coalesce(
        F.lead("moved_on").over(product_window), F.date_add(as_of, 1)
    )
    out_of_stock_days = F.when(
        F.sum("on_hand").over(product_window) <= 0,
        F.datediff(next_movement_date, "moved_on"),
    )
    daily_changes = (
        movements.groupBy("product_id", "moved_on")
        .agg(F.sum("quantity").alias("on_hand"))
        .select("product_id", "on_hand", out_of_stock_days.alias("out_of_stock_days"))
    )
    recent_sales = (
        shop.sales(F.col("order_date") > F.date_sub(as_of, recent_days))
        .where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .select("product_id", "quantity")
    )
    daily_units = F.col("quantity") / recent_days
    return drill_across([daily_changes, recent_sales], ["product_id"]).select(
        "product_id",
        "on_hand",
        daily_units.alias("daily_units"),
        F.when(F.col("on_hand") > 0, safe_divide("on_hand", daily_units))
        .otherwise(0.0)
        .alias("cover_days"),
        "out_of_stock_days",
    )


JOBS = (maintain_stock_fact, stock_cover)
