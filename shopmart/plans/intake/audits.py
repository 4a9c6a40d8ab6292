"""Data quality audits to run on the raw extracts before loading them."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import day_of, seconds_between
from shopmart.functions.money import rate_or_zero, safe_divide
from shopmart.operators import quality
from shopmart.operators.olap import drill_across
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.schemas import CONSTRAINTS

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "shop_products"),
    ("shop_events", "order_id", "shop_orders"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_products", "category_id", "product_categories"),
)


def check_extracts(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = tuple(CONSTRAINTS)
) -> DataFrame:
    """Validate the extracts against the not-null and key constraints that all other jobs assume.

    A table has ``passed`` if no required value is missing and its key is unique. In tables that
    allow redelivery, rows may share a key only if they are exact duplicates.
    """
    shop = Shop(spark, source_dir)

    def check_table(name: str) -> DataFrame:
        constraints = CONSTRAINTS[name]
        counts = quality.audit_keys(
            shop.table(name), constraints.key, constraints.required
        )
        key_violations = F.col(
            "conflicting_keys" if constraints.may_repeat else "repeated_rows"
        )
        passed = (F.col("incomplete_rows") == 0) & (key_violations == 0)
        return counts.select(
            F.lit(name).alias("table_name"), "*", passed.alias("passed")
        )

    return reduce(DataFrame.union, map(check_table, tables))


def find_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows whose foreign key has no matching parent row, once per violated key."""
    shop = Shop(spark, source_dir)

    def find_fk_violations(
        child_table: str, column: str, parent_table: str
    ) -> DataFrame:
        df = shop.table(child_table)
        child = df.select(F.col(df.columns[0]).alias("child_id"), column)
        return (
            quality.find_orphans(child, shop.table(parent_table), [column])
            .distinct()
            .select(
                F.lit(child_table).alias("child_table"),
                F.lit(column).alias("child_column"),
                "child_id",
                F.col(column).alias("missing_id"),
            )
        )

    return reduce(DataFrame.union, [find_fk_violations(*fk) for fk in FOREIGN_KEYS])


def profile_columns(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = ("order_lines", "shop_customers"),
) -> DataFrame:
    """Profile every raw column: row count, null count, distinct count and value range."""
    shop = Shop(spark, source_dir)
    profiles = [
        quality.profile(shop.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return reduce(DataFrame.union, profiles)


def reconcile_order_totals(
    spark: SparkSession, source_dir: str, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Reconcile each order's header total, less shipping, with its line total including tax.

    The ``outcome`` is ``match`` within the tolerance, ``header_only`` or ``lines_only`` if one
    side is missing, and otherwise ``mismatch``, which includes headers without a total.
    """
    shop = Shop(spark, source_dir)
    header_amount = F.col("header_total") - F.coalesce("shipping_fee", F.lit(0))
    line_amount = F.col("net_amount") * (1 + rate_or_zero("tax_rate"))
    reconciled = quality.reconcile(
        shop.orders().withColumn("amount", header_amount),
        shop.lines().withColumn("amount", line_amount),
        keys=["order_id"],
        measures=["amount"],
        tolerance=tolerance,
    )
    return reconciled.select(
        "order_id",
        F.col("left_amount").cast("double").alias("header_amount"),
        F.col("right_amount").cast("double").alias("line_amount"),
        (F.col("left_amount") - F.col("right_amount"))
        .cast("double")
        .alias("difference"),
        "outcome",
    ).replace(
        {"left_only": "header_only", "right_only": "lines_only"}, subset=["outcome"]
    )


def event_arrival_report(
    spark: SparkSession, source_dir: str, lateness: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Report event redeliveries and delays per day and type, to help set lateness thresholds.

    An event is early if ``received_at`` precedes ``event_at``, which indicates device clock skew.
    """
    events = (
        Shop(spark, source_dir)
        .table("shop_events")
        .groupBy("event_id", "event_type", "event_at", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("delay", seconds_between("event_at", "received_at"))
    )
    return events.groupBy(day_of("event_at").alias("event_date"), "event_type").agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.count("*").alias("event_count"),
        F.count_if(F.col("delay") < 0).alias("early_events"),
        F.count_if(F.col("delay") > lateness.total_seconds()).alias("late_events"),
        F.count_if(day_of("received_at") > day_of("event_at")).alias("next_day_events"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def order_mix_drift(
    spark: SparkSession,
    source_dir: str,
    attributes: Sequence[str] = ("channel", "ship_country", "order_status"),
) -> DataFrame:
    """Measure month-over-month drift in the distribution of each order attribute.

    ``drift`` is the total variation distance: the share of orders that would need a different
    value to restore the previous distribution. A spike often means that a source renamed a code
    or stopped sending some orders. A month is reported only if both it and the previous month
    had orders.
    """
    orders = Shop(spark, source_dir).orders()
    unpivoted = orders.unpivot("order_month", list(attributes), "attribute", "value")
    counts = materialize(unpivoted.groupBy("attribute", "order_month", "value").count())
    current = counts.withColumnRenamed("count", "now")
    previous = counts.withColumn("order_month", F.add_months("order_month", 1))
    grain = ["attribute", "order_month"]
    combined = drill_across(
        [current, previous.withColumnRenamed("count", "before")], [*grain, "value"]
    )

    totals = combined.groupBy(*grain).agg(
        F.sum("now").alias("all"), F.sum("before").alias("all_before")
    )
    # The totals are small enough to broadcast: one row per attribute and calendar month.
    with_totals = combined.join(F.broadcast(totals), grain).where(
        F.least("all", "all_before") > 0
    )
    return with_totals.groupBy(*grain).agg(
        F.sum("now").alias("order_count"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("vanished_values"),
        (
            F.sum(
                F.abs(safe_divide("now", "all") - safe_divide("before", "all_before"))
            )
            / 2
        ).alias("drift"),
    )


JOBS = (
    check_extracts,
    find_orphans,
    profile_columns,
    reconcile_order_totals,
    event_arrival_report,
    order_mix_drift,
)
