"""Sales trends: period comparisons, running totals, seasonality, price-volume bridge, anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import as_doubles, safe_divide, total
from shopmart.operators import calendar
from shopmart.plans.shop import Shop, in_years


def compare_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the month-on-month and year-on-year change in net sales per category.

    Months without sales are zero-filled, so lags always refer to calendar months.
    """
    shop = Shop(spark, source_dir)
    sales = shop.lines_with_product(shop.sales(), "category_id")
    monthly = sales.groupBy("category_id", "order_month").agg(
        F.sum("net_amount").alias("net_sales")
    )
    lagged = calendar.compare_periods(
        monthly, ["category_id"], "order_month", "net_sales", [1, 12]
    )
    mom_change, yoy_change = (F.col("net_sales") - F.col(f"prior_{n}") for n in (1, 12))
    return lagged.select(
        "category_id",
        "order_month",
        F.col("net_sales").cast("double"),
        F.col("prior_1").cast("double").alias("prior_month_sales"),
        F.col("prior_12").cast("double").alias("prior_year_sales"),
        mom_change.cast("double").alias("mom_change"),
        yoy_change.cast("double").alias("yoy_change"),
        safe_divide(mom_change, "prior_1").alias("mom_rate"),
        safe_divide(yoy_change, "prior_12").alias("yoy_rate"),
    )


def running_totals(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Compute year-to-date and trailing net sales per product, for each day it had sales.

    The trailing mean is per calendar day, so days without sales lower it.
    """
    shop = Shop(spark, source_dir)
    row_count = shop.row_count("order_lines")
    totals = calendar.running_totals(
        shop.sales(), ["product_id"], "order_date", "net_amount", days, row_count
    )
    return totals.select(
        "product_id",
        "order_date",
        F.col("net_amount").cast("double").alias("net_sales"),
        F.col("year_to_date").cast("double").alias("ytd_sales"),
        F.col("trailing").cast("double").alias("trailing_sales"),
        safe_divide("trailing", F.lit(days)).alias("trailing_daily_mean"),
    )


def seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a seasonal index per weekday (Monday is 1) and month, relative to mean daily sales.

    Includes every day from the first to the last sale, even days without sales.
    """
    orders = Shop(spark, source_dir).order_sales()
    daily = orders.groupBy("order_date").agg(F.sum("net_sales").alias("net_sales"))
    periods = (
        calendar.fill_missing_periods(daily, [], "order_date")
        .withColumns(
            {"weekday": F.weekday("order_date") + 1, "month": F.month("order_date")}
        )
        .unpivot("net_sales", ["weekday", "month"], "period_kind", "period_no")
        .groupBy("period_kind", "period_no")
        .agg(F.count("*").alias("day_count"), F.sum("net_sales").alias("net_sales"))
    )
    window = Window.partitionBy("period_kind")
    mean = safe_divide("net_sales", "day_count")
    overall_mean = safe_divide(
        F.sum("net_sales").over(window), F.sum("day_count").over(window)
    )
    return periods.withColumns(
        {"mean_daily_sales": mean, "seasonal_index": safe_divide(mean, overall_mean)}
    ).drop("net_sales")


def price_volume_bridge(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Decompose the change in each category's net sales from the prior year to ``year``.

    For products sold in both years, the change splits into volume (at the prior price) and price
    (at the current volume). Products sold in only one year are new or lost. The four effects sum
    to the change. Lines without a positive quantity are excluded, as they have no unit price.
    """
    shop = Shop(spark, source_dir)
    sales = shop.sales(in_years(year - 1, year)).where(F.col("quantity") > 0)
    sales = shop.gather_by_product(sales, ["order_year"], ["net_amount", "quantity"])

    def sum_for_year(order_year: int, measure: str) -> Column:
        return F.sum(F.when(F.col("order_year") == order_year, F.col(measure)))

    products = sales.groupBy("product_id").agg(
        sum_for_year(year - 1, "net_amount").alias("old_net"),
        sum_for_year(year - 1, "quantity").alias("old_units"),
        sum_for_year(year, "net_amount").alias("new_net"),
        sum_for_year(year, "quantity").alias("new_units"),
    )
    old_net, old_units, new_net, new_units = map(F.col, products.columns[1:])
    # Dividing last keeps the price effect of an unchanged price at exactly 0.
    effects = {
        "prior_sales": total(old_net),
        "current_sales": total(new_net),
        "volume_effect": total(
            safe_divide((new_units - old_units) * old_net, old_units)
        ),
        "price_effect": total(
            safe_divide(new_net * old_units - old_net * new_units, old_units)
        ),
        "new_effect": total(new_net, where=old_units.isNull()),
        "lost_effect": total(-old_net, where=new_units.isNull()),
    }
    by_category = shop.with_product(products, "category_id").groupBy("category_id")
    bridge = by_category.agg(*[effect.alias(name) for name, effect in effects.items()])
    return bridge.withColumns(as_doubles(*effects))


def order_volume_anomalies(
    spark: SparkSession,
    source_dir: str,
    weeks: int = 8,
    deviations: int = 3,
    min_orders: int = 3,
) -> DataFrame:
    """Flag the days on which a channel's order count deviates from its baseline.

    The baseline is the same weekday of the previous ``weeks`` weeks. A day is ``high`` or
    ``low`` if it is more than ``deviations`` standard deviations, and at least ``min_orders``,
    from the baseline mean. Days without orders are zero-filled so that outages are detected.
    """
    orders = (
        Shop(spark, source_dir)
        .orders()
        .withColumnRenamed("order_date", "calendar_date")
    )
    daily = orders.groupBy("channel", "calendar_date").agg(
        F.count("*").alias("order_count")
    )
    weekday_window = Window.partitionBy("channel", F.weekday("calendar_date"))
    baseline_window = weekday_window.orderBy("calendar_date").rowsBetween(-weeks, -1)
    count = F.col("order_count").cast("decimal(13,0)")
    daily_stats = calendar.fill_missing_periods(
        daily, ["channel"], "calendar_date"
    ).withColumns(
        {
            "weeks_seen": F.count("*").over(baseline_window),
            "sum": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )
    # Scale the difference and variance to integers so the comparison is exact at the threshold.
    scaled_diff = weeks * count - F.col("sum")
    scaled_variance = weeks * F.col("squares") - F.col("sum") * F.col("sum")
    is_anomaly = (
        (weeks - 1) * scaled_diff * scaled_diff
        > deviations**2 * weeks * scaled_variance
    ) & (F.abs(scaled_diff) >= weeks * min_orders)
    return daily_stats.where(F.col("weeks_seen") == weeks).select(
        *daily.columns,
        safe_divide("sum", F.lit(weeks)).alias("baseline_mean"),
        F.sqrt(safe_divide(scaled_variance, F.lit(weeks * (weeks - 1)))).alias(
            "baseline_stddev"
        ),
        F.when(~is_anomaly, "none")
        .when(scaled_diff > 0, "high")
        .otherwise("low")
        .alias("anomaly"),
    )


JOBS = (
    compare_periods,
    running_totals,
    seasonality,
    price_volume_bridge,
    order_volume_anomalies,
)
