"""Active buyer counts, cohort analysis and customer retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.dates import calendar_months_between
from shopmart.functions.money import as_doubles, safe_divide, total
from shopmart.operators.calendar import fill_missing_periods, rolling_distinct_count
from shopmart.operators.olap import drill_across, top_n
from shopmart.operators.sketches import distinct_sketch, merged_distinct_count
from shopmart.plans.shop import Shop
from shopmart.sources.tables import literal_rows
from shopmart.sources.warehouse import Warehouse

DAILY_BUYER_SKETCHES_TABLE = "daily_buyer_sketches"


def _get_customer_months(shop: Shop) -> DataFrame:
    """Return each customer's months with sales. Guests are kept, as they extend the date range."""
    return shop.orders_with_lines().select("customer_id", "order_month").distinct()


def _aggregate_cohort_months(customer_months: DataFrame, *sum_cols: str) -> DataFrame:
    """Count buyers and sum ``sum_cols`` per cohort and month, from one row per customer-month."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    is_customer = F.col("customer_id").isNotNull()
    totals = (
        customer_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count_if(is_customer).alias("buyers"),
            *[total(name, where=is_customer).alias(name) for name in sum_cols],
        )
    )
    cohort_months = fill_missing_periods(
        totals, ["cohort_month"], "order_month", "month"
    ).select(
        "cohort_month",
        calendar_months_between("cohort_month", "order_month").alias("month_offset"),
        # Every member buys in the cohort's first month, so the maximum is the cohort size.
        F.max("buyers").over(Window.partitionBy("cohort_month")).alias("cohort_size"),
        "buyers",
        *sum_cols,
    )
    return cohort_months.where(
        (F.col("month_offset") >= 0) & (F.col("cohort_size") > 0)
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts, grouped by first purchase month."""
    cohorts = _aggregate_cohort_months(_get_customer_months(Shop(spark, source_dir)))
    return cohorts.withColumn("retention", safe_divide("buyers", "cohort_size"))


def cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each cohort's cumulative net sales per customer, by months since first purchase.

    ``value_per_customer`` shows when a cohort has paid back its acquisition cost.
    """
    orders = Shop(spark, source_dir).order_sales().groupBy("customer_id", "order_month")
    cohorts = _aggregate_cohort_months(
        orders.agg(F.sum("net_sales").alias("net_sales")), "net_sales"
    )
    cumulative_sales = F.sum("net_sales").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    cohort_values = cohorts.withColumn(
        "value_per_customer", safe_divide(cumulative_sales, "cohort_size")
    )
    return cohort_values.drop("buyers").withColumns(as_doubles("net_sales"))


def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active (new, retained and reactivated) and lapsed customers per month.

    Retained customers also bought in the previous month; reactivated ones returned after a gap;
    lapsed ones bought in the previous month but not in the current one.
    """
    prev_month = F.lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    month_gap = F.when(
        F.col("customer_id").isNotNull(),
        calendar_months_between(prev_month, "order_month"),
    )
    monthly_counts = (
        _get_customer_months(Shop(spark, source_dir))
        .withColumn("pause", month_gap)
        .groupBy("order_month")
        .agg(
            F.count("customer_id").alias("active_customers"),
            (F.count("customer_id") - F.count("pause")).alias("new_customers"),
            F.count_if(F.col("pause") == 1).alias("retained_customers"),
            F.count_if(F.col("pause") > 1).alias("reactivated_customers"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per month.
    prev_active = F.lag("active_customers", default=0).over(
        Window.orderBy("order_month")
    )
    return fill_missing_periods(monthly_counts, [], "order_month", "month").withColumn(
        "lapsed_customers", prev_active - F.col("retained_customers")
    )


def rolling_active_buyers(
    spark: SparkSession, source_dir: str, widths: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct buyers per calendar day, over trailing windows of ``widths`` days."""
    orders = Shop(spark, source_dir).orders()
    counts = rolling_distinct_count(orders, "customer_id", "order_date", widths)
    return counts.toDF("calendar_date", *[f"buyers_{width}d" for width in widths])


def time_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the survival curve of days to a second order, by the channel of the first order.

    ``share_waiting`` is the Kaplan-Meier estimate of the share without a second order after
    ``duration_days``. Customers who have not reordered are right-censored at the latest order
    date in the data, so recent customers do not bias a channel's repeat rate downward.
    """
    orders = Shop(spark, source_dir).orders()
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    first_two_orders = top_n(
        customer_orders, ["customer_id"], ["ordered_at", "order_id"], 2
    )
    customers = first_two_orders.groupBy("customer_id").agg(
        F.min_by("channel", "place").alias("channel"),
        F.min("order_date").alias("first_day"),
        F.max(F.when(F.col("place") == 2, F.col("order_date"))).alias("second_day"),
    )
    observed_until = F.coalesce("second_day", orders.agg(F.max("order_date")).scalar())
    durations = (
        customers.withColumn("duration_days", F.datediff(observed_until, "first_day"))
        .groupBy("channel", "duration_days")
        .agg(F.count("*").alias("customers"), F.count("second_day").alias("repeaters"))
    )
    channel_window = Window.partitionBy("channel")
    running_window = channel_window.orderBy("duration_days")
    prior_exits = F.sum("customers").over(running_window) - F.col("customers")
    return (
        durations.withColumn(
            "at_risk", F.sum("customers").over(channel_window) - prior_exits
        )
        .where(F.col("repeaters") > 0)
        .select("channel", "duration_days", "at_risk", "repeaters")
        .withColumn(
            "share_waiting",
            F.product(1 - safe_divide("repeaters", "at_risk")).over(running_window),
        )
    )


def estimate_buyers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into buyer estimates per day, month, year and for all time."""
    period_starts = {
        "day": F.col("order_date"),
        "month": F.trunc("order_date", "month"),
        "year": F.trunc("order_date", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = daily_sketches.withColumns(period_starts).unpivot(
        ["order_count", "sketch"], list(period_starts), "period_kind", "period_start"
    )
    estimates = periods.groupBy("period_kind", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        merged_distinct_count("sketch").alias("buyers"),
    )
    default_total = literal_rows(
        daily_sketches.sparkSession, [("all", None, 0, 0)], estimates.schema
    )
    return drill_across([estimates, default_total], ["period_kind", "period_start"])


def distinct_rollup_approx(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall, typically to within 1%.

    One HyperLogLog sketch per day is stored in ``daily_buyer_sketches``. Longer periods are
    rolled up from those sketches without rescanning the orders.
    """
    orders = Shop(spark, source_dir).orders().where(F.col("customer_id").isNotNull())
    daily_sketches = orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        distinct_sketch("customer_id").alias("sketch"),
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(DAILY_BUYER_SKETCHES_TABLE, daily_sketches)
    warehouse.publish()
    return estimate_buyers_per_period(warehouse.read(DAILY_BUYER_SKETCHES_TABLE))


JOBS = (
    cohort_retention,
    cohort_value,
    customer_activity,
    rolling_active_buyers,
    time_to_second_order,
    distinct_rollup_approx,
)
