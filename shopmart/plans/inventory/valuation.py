"""First-in, first-out (FIFO) inventory valuation."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shopmart.functions.dates import month_of
from shopmart.functions.money import AMOUNT_TYPE
from shopmart.operators.fifo import compute_fifo_totals
from shopmart.operators.olap import drill_across
from shopmart.plans.inventory.stock import STOCK_KEYS, deduplicate_movements
from shopmart.plans.shop import Shop
from shopmart.scratch import set_aside


def _product_month_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("month_start")


def _compute_cumulative_totals(
    movements: DataFrame, lots: DataFrame, aged_after_days: int
) -> DataFrame:
    """Compute month-end running totals of movements, receipts and aged receipts per product.

    Only months in which the product had movements are returned.
    """
    month = month_of("moved_on").alias("month_start")
    aging_month = month_of(F.date_add("moved_on", aged_after_days + 1)).alias(
        "month_start"
    )
    units = F.col("units")
    cost = F.col("units") * F.col("price")
    uncosted_units = (units * F.col("is_uncosted")).alias("uncosted")
    flows = [
        movements.select("product_id", month, "quantity", F.lit(1).alias("movements")),
        lots.select(
            "product_id",
            month,
            units.alias("received"),
            cost.alias("cost"),
            uncosted_units,
        ),
        lots.select(
            "product_id", aging_month, units.alias("aged"), cost.alias("aged_cost")
        ),
    ]
    product_window = _product_month_window()
    sum_columns = ("quantity", "received", "cost", "uncosted", "aged", "aged_cost")
    running_totals = drill_across(flows, STOCK_KEYS).withColumns(
        {name: F.sum(name).over(product_window) for name in sum_columns}
    )
    return running_totals.where(F.col("movements") > 0)


def value_stock_fifo(
    spark: SparkSession, source_dir: str, aged_after_days: int = 180
) -> DataFrame:
    """Compute FIFO consumed cost and closing value for each product and month with movements.

    Each receipt is a lot, valued at zero if its cost is missing. All other movements are netted
    and consume lots oldest first, so a return reverses the latest consumption. ``aged_value``
    is the value of stock received more than ``aged_after_days`` before month end, and
    ``unmatched_units`` is the surplus or shortage not matched to any lot.
    """
    ledger = Shop(spark, source_dir).table("stock_movements")
    is_lot = (F.col("movement_type") == "receipt") & (F.col("quantity") > 0)
    movements = deduplicate_movements(
        ledger.withColumn("is_lot", is_lot), "is_lot", "unit_cost"
    )
    movements = set_aside(movements, "movements")
    lots = movements.where("is_lot").withColumns(
        {
            "units": F.col("quantity"),
            "price": F.coalesce("unit_cost", F.lit(0).cast(AMOUNT_TYPE)),
            "is_uncosted": F.isnull("unit_cost").cast("long"),
        }
    )
    closing_units = F.least(F.greatest("quantity", F.lit(0)), "received")
    running_totals = _compute_cumulative_totals(movements, lots, aged_after_days)
    running_totals = running_totals.withColumn(
        "units", F.col("received") - closing_units
    )
    unit_rates = {"used_cost": F.col("price"), "used_uncosted": F.col("is_uncosted")}
    fifo_totals = compute_fifo_totals(
        running_totals, lots, "product_id", ["moved_on", "movement_id"], unit_rates
    )

    used_cost = F.col("used_cost")
    previous_used_cost = F.lag(used_cost, default=0).over(_product_month_window())
    aged_value = F.when(
        F.col("aged") > F.col("units"), F.col("aged_cost") - used_cost
    ).otherwise(0)
    return fifo_totals.select(
        *STOCK_KEYS,
        closing_units.alias("closing_units"),
        (F.col("uncosted") - F.col("used_uncosted")).alias("uncosted_units"),
        (F.col("quantity") - closing_units).alias("unmatched_units"),
        (F.col("cost") - used_cost).cast("double").alias("closing_value"),
        aged_value.cast("double").alias("aged_value"),
        (used_cost - previous_used_cost).cast("double").alias("consumed_cost"),
    )


JOBS = (value_stock_fifo,)
