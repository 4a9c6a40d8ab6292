"""Visitor behaviour: sessionization, conversion funnels, attribution and traffic versus sales."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import month_of
from shopmart.functions.money import as_doubles, safe_divide, total
from shopmart.functions.records import extract_json_string
from shopmart.functions.text import null_if_empty
from shopmart.operators import olap
from shopmart.operators.events import (
    compute_funnel,
    aggregate_trailing_window,
    merge_sessions,
    build_session_fragments,
)
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    spark: SparkSession, source_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Split each visitor's events into sessions wherever inactivity exceeds ``gap``."""
    purchase_amount = F.when(F.col("event_type") == "purchase", F.col("amount")).alias(
        "spent"
    )
    events = Shop(spark, source_dir).events("visitor_id", "event_at", purchase_amount)
    events = events.where(F.col("visitor_id").isNotNull())
    aggregates = {"event_count": F.count("*"), "purchase_value": total("spent")}
    fragments = build_session_fragments(
        events, "visitor_id", "event_at", gap, aggregates
    )
    return merge_sessions(fragments, "visitor_id", gap).withColumns(
        as_doubles("purchase_value")
    )


def conversion_funnel(
    spark: SparkSession,
    source_dir: str,
    steps: Sequence[str] = ("view", "cart", "checkout", "purchase"),
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count visitors who reach each step in order, within a time limit from their first attempt."""
    events = Shop(spark, source_dir).table("shop_events")
    conditions = [F.col("event_type") == step for step in steps]
    return compute_funnel(events, "visitor_id", "event_at", conditions, within).select(
        "step_no",
        F.element_at(F.lit(list(steps)), F.col("step_no")).alias("step_name"),
        F.col("reached").alias("visitors"),
        safe_divide("reached", "reached_first").alias("share_of_first"),
        safe_divide("reached", "reached_previous").alias("share_of_previous"),
    )


def purchase_attribution(
    spark: SparkSession, source_dir: str, span: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to its visitor's first-touch and last-touch campaigns.

    A touch is any event with a campaign in the lookback window, from ``span`` before the
    purchase up to the purchase itself.
    """
    events = Shop(spark, source_dir).events(
        "visitor_id",
        "event_at",
        "amount",
        F.col("event_type").eqNullSafe("purchase").alias("is_purchase"),
        null_if_empty(extract_json_string("props", "campaign")).alias("campaign"),
    )
    is_purchase = F.col("is_purchase")
    events = materialize(events.where(is_purchase | F.col("campaign").isNotNull()))
    touches = aggregate_trailing_window(
        events, "visitor_id", "event_at", "event_id", is_purchase, "campaign", span
    )
    purchases = events.where(is_purchase).join(touches, "event_id", "left")
    return purchases.select(
        "event_id",
        "amount",
        F.coalesce("count", F.lit(0)).alias("touch_count"),
        F.col("first").alias("first_campaign"),
        F.col("last").alias("last_campaign"),
    )


def drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine views and cart additions with units and net sales, per product and month."""
    shop = Shop(spark, source_dir)
    events = shop.events(
        "event_type", "product_id", month_of("event_at").alias("month_start")
    )
    traffic = events.where(F.col("event_type").isin("view", "cart")).select(
        "month_start",
        "product_id",
        (F.col("event_type") == "view").cast("int").alias("views"),
        (F.col("event_type") == "cart").cast("int").alias("carts"),
    )
    sales = shop.sales().select(
        F.col("order_month").alias("month_start"),
        "product_id",
        F.col("quantity").alias("units"),
        F.col("net_amount").alias("net_sales"),
    )
    row_count = shop.row_count("shop_events") + shop.row_count("order_lines")
    combined = olap.drill_across(
        [traffic, sales], ["month_start", "product_id"], row_count
    )
    return combined.withColumns(
        {**as_doubles("net_sales"), "units_per_view": safe_divide("units", "views")}
    )


JOBS = (sessionize, conversion_funnel, purchase_attribution, drill_across)
