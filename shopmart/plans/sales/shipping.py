"""Shipping metrics: delays, backlog, fee allocation and order fulfilment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide, total
from shopmart.operators.allocation import ROWS_PER_TASK, allocate
from shopmart.operators.calendar import fill_missing_periods
from shopmart.operators.joins import find_hot_keys
from shopmart.operators.olap import drill_across
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize


def shipping_delays(
    spark: SparkSession, source_dir: str, target_days: int = 3
) -> DataFrame:
    """Compute the mean and p90 days from order to shipment, and the on-time share.

    Returns one row per year and country. Lines that are unshipped, or whose ship date precedes
    the order date, are counted separately and excluded from the metrics.
    """
    group_cols = ["order_year", "ship_country"]
    sales = Shop(spark, source_dir).sales()
    sales = sales.withColumn("delay", F.datediff("shipped_on", "order_date"))
    # Delays are whole days, so their histogram is small and the exact percentile is cheap.
    histogram = sales.groupBy(*group_cols, "delay").agg(F.count("*").alias("lines"))
    delay = F.col("delay")
    measured_lines = total("lines", where=delay >= 0)
    return histogram.groupBy(*group_cols).agg(
        total("lines", where=delay.isNull()).alias("unshipped_lines"),
        total("lines", where=delay < 0).alias("negative_lines"),
        measured_lines.alias("measured_lines"),
        safe_divide(
            total(delay * F.col("lines"), where=delay >= 0), measured_lines
        ).alias("mean_days"),
        F.percentile(F.when(delay >= 0, delay), 0.9, F.col("lines")).alias("p90_days"),
        safe_divide(
            total("lines", where=delay.between(0, target_days)), measured_lines
        ).alias("on_time_share"),
    )


def shipping_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the lines and units ordered but not yet shipped, per category and day.

    A line enters the backlog on its order date and leaves on its ship date. The backlog is the
    running sum of these movements, which avoids exploding each line into a row per open day.
    Lines whose ship date precedes the order date are excluded.
    """
    shop = Shop(spark, source_dir)
    has_valid_dates = F.col("shipped_on").isNull() | (
        F.col("shipped_on") >= F.col("order_date")
    )
    keys = ["category_id", "calendar_date"]
    # Aggregating each date separately gives two groups per category and day, regardless of delay.
    movement_dates = F.posexplode(F.array("order_date", "shipped_on")).alias(
        "step", "calendar_date"
    )
    daily = materialize(
        shop.lines_with_product(shop.sales().where(has_valid_dates), "category_id")
        .select("category_id", "quantity", movement_dates)
        .groupBy("step", *keys)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    opened, shipped = (
        daily.where(F.col("step") == step).drop("step") for step in (0, 1)
    )
    shipped = shipped.where(
        F.col("calendar_date") <= opened.agg(F.max("calendar_date")).scalar()
    )
    movements = drill_across(
        [
            opened.toDF(*keys, "opened_lines", "opened_units"),
            shipped.toDF(*keys, "shipped_lines", "shipped_units"),
        ],
        keys,
    )
    running_window = Window.partitionBy("category_id").orderBy("calendar_date")
    return fill_missing_periods(movements, ["category_id"], "calendar_date").select(
        *keys,
        "opened_lines",
        "shipped_lines",
        F.sum(F.col("opened_lines") - F.col("shipped_lines"))
        .over(running_window)
        .alias("open_lines"),
        F.sum(F.col("opened_units") - F.col("shipped_units"))
        .over(running_window)
        .alias("open_units"),
    )


def with_shipping_fees(shop: Shop, lines: DataFrame) -> DataFrame:
    """Add ``allocated_fee`` to the lines of known orders. Requires all lines of each order."""
    orders = shop.orders()
    row_count = shop.row_count("order_lines")
    # Counting before deduplication may overestimate an order, which is harmless and saves a shuffle.
    hot_keys = find_hot_keys(
        shop.table("order_lines"), ["order_id"], ROWS_PER_TASK, row_count
    )
    allocated = allocate(
        orders,
        lines,
        "order_id",
        "shipping_fee",
        "gross_amount",
        "line_id",
        hot_keys,
        row_count,
    )
    return allocated.withColumnRenamed("allocated", "allocated_fee")


def allocate_shipping_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's shipping fee to its lines pro rata by gross amount, exact to the cent."""
    shop = Shop(spark, source_dir)
    lines = shop.lines(by_order=True).select(
        "line_id", "order_id", "product_id", "gross_amount"
    )
    return with_shipping_fees(shop, lines).drop("gross_amount")


def build_fulfilment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an accumulating snapshot fact table with each order's milestone dates.

    An order is complete once all its lines have shipped. ``status_by_lines`` is derived from
    the lines, so it can be used to detect an inconsistent header status.
    """
    shop = Shop(spark, source_dir)
    open_lines = F.count("*") - F.count("shipped_on")
    lines = shop.lines(by_order=True)
    milestones = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        open_lines.alias("open_lines"),
        F.count_if("is_returned").alias("returned_lines"),
        F.min("shipped_on").alias("first_shipped_on"),
        F.when(open_lines == 0, F.max("shipped_on")).alias("completed_on"),
    )
    status = (
        F.when(F.col("completed_on").isNotNull(), "fulfilled")
        .when(F.col("first_shipped_on").isNotNull(), "partial")
        .otherwise("open")
    )
    orders = shop.orders().select("order_id", "order_date", "order_status")
    fact = orders.join(milestones, "order_id", "left").fillna(0)
    return fact.withColumns(
        {
            "days_to_first_shipment": F.datediff("first_shipped_on", "order_date"),
            "days_to_completion": F.datediff("completed_on", "order_date"),
            "status_by_lines": status,
        }
    )


JOBS = (
    shipping_delays,
    shipping_backlog,
    allocate_shipping_fees,
    build_fulfilment_fact,
)
