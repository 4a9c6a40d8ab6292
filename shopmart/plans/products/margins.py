"""Product gross margin and promotion lift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.dates import month_of, quarter_of
from shopmart.functions.money import as_doubles, safe_divide, total
from shopmart.operators.history import lookup_overlapping_intervals
from shopmart.operators.partitioning import spread
from shopmart.plans.sales.shipping import with_shipping_fees
from shopmart.plans.shop import Shop

REGULAR = "regular"
PROMOTED = ("featured", "clearance")


def gross_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute net sales minus cost of goods and allocated shipping fees, per product and month.

    Each line uses the unit cost effective on its order date. If any line has no unit cost, the
    margin for that product and month is null rather than overstated.
    """
    shop = Shop(spark, source_dir)
    keys = ["product_id", "order_date"]
    daily = shop.spread_lines(with_shipping_fees(shop, shop.sales()), *keys).groupBy(
        keys
    )
    daily = daily.agg(
        F.count("*").alias("lines"),
        *[
            F.sum(name).alias(name)
            for name in ("quantity", "net_amount", "allocated_fee")
        ],
    )
    daily = shop.spread_lines(daily, "product_id")
    costs = shop.table("product_costs").dropna(subset="unit_cost")
    with_costs = lookup_overlapping_intervals(
        daily, costs, "product_id", "order_date", sequence="cost_id"
    )
    unit_cost = F.col("span.unit_cost")
    monthly = with_costs.groupBy(
        month_of("order_date").alias("order_month"), "product_id"
    ).agg(
        total("lines", where=unit_cost.isNull()).alias("uncosted_lines"),
        F.sum("net_amount").alias("net_sales"),
        total(F.col("quantity") * unit_cost).alias("cost_of_goods"),
        F.sum("allocated_fee").alias("shipping_fees"),
    )
    gross_profit = F.col("net_sales") - F.col("cost_of_goods") - F.col("shipping_fees")
    margin = F.when(F.col("uncosted_lines") == 0, gross_profit)
    return monthly.withColumns(
        as_doubles("net_sales", "cost_of_goods", "shipping_fees")
        | {
            "margin": margin.cast("double"),
            "margin_rate": safe_divide(margin, "net_sales"),
        }
    )


def _get_quarters_after_regular(shop: Shop) -> DataFrame:
    """Return quarterly shelf state and units for products that were regular the prior quarter."""
    keys = ["product_id", "quarter_start"]
    snapshots = shop.table("price_snapshots").withColumn(
        "quarter_start", quarter_of("snapshot_on")
    )
    listing_count = shop.row_count("price_snapshots")
    # Use the same partition count for states and sales so their join needs no extra shuffle.
    row_count = max(listing_count, shop.row_count("order_lines"))
    snapshots = spread(snapshots, keys, row_count)
    states = snapshots.groupBy(keys).agg(
        F.min_by("shelf_state", "snapshot_on").alias("shelf_state")
    )
    sales = shop.sales().withColumn("quarter_start", quarter_of("order_date"))
    sales = spread(sales.where(F.col("quantity") > 0), keys, row_count)
    units_sold = sales.groupBy(keys).agg(F.sum("quantity").alias("units"))
    product_window = Window.partitionBy("product_id").orderBy("quarter_start")
    previous = F.lag(F.struct("quarter_start", "shelf_state", "units")).over(
        product_window
    )
    return (
        spread(states.join(units_sold, keys, "left"), ["product_id"], listing_count)
        .withColumn("before", previous)
        .where(F.col("before.quarter_start") == F.add_months("quarter_start", -3))
        .where(F.col("before.shelf_state") == REGULAR)
    )


def promotion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the unit sales lift of featured and clearance products, per quarter and category.

    The baseline assumes the same quarter-over-quarter growth as the control group: products in
    the same category that stayed regular. A ``lift`` of 1 means the promotion had no effect.
    """
    shop = Shop(spark, source_dir)
    products = shop.table("shop_products").select("product_id", "category_id")
    groups = _get_quarters_after_regular(shop).join(products, "product_id")
    groups = groups.groupBy("quarter_start", "category_id", "shelf_state").agg(
        F.count("*").alias("products"),
        total("before.units").alias("units_before"),
        total("units").alias("units_during"),
    )
    window = Window.partitionBy("quarter_start", "category_id")
    is_control = (F.col("shelf_state") == REGULAR).cast("int")
    control_cols = {
        f"control_{name.removeprefix('units_')}": F.sum(F.col(name) * is_control).over(
            window
        )
        for name in ("products", "units_before", "units_during")
    }
    expected_units = F.col("units_before") * safe_divide(
        "control_during", "control_before"
    )
    promoted = groups.withColumns(control_cols).where(
        F.col("shelf_state").isin(*PROMOTED)
    )
    lift = safe_divide("units_during", expected_units)
    return promoted.withColumns({"expected_units": expected_units, "lift": lift})


JOBS = (gross_margin, promotion_lift)
