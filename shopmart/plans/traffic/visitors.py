"""Visitor identity stitching and bot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import day_of
from shopmart.plans.shop import Shop


def stitch_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each visitor who ever signed in to the most recently signed-in customer.

    Joining events to this table attributes anonymous browsing to a customer. ``is_shared`` flags
    devices on which several customers signed in, where that attribution may be wrong.
    """
    events = Shop(spark, source_dir).events("visitor_id", "customer_id", "event_at")
    is_signed_in = F.col("customer_id").isNotNull()
    signed_in_at = F.when(is_signed_in, F.struct("event_at", "event_id"))
    by_visitor = events.dropna(subset=["visitor_id"]).groupBy("visitor_id")
    return by_visitor.agg(
        F.max_by("customer_id", signed_in_at).alias("customer_id"),
        (F.min("customer_id") < F.max("customer_id")).alias("is_shared"),
        F.count_if(is_signed_in).alias("signed_in_events"),
        F.count_if(~is_signed_in).alias("anonymous_events"),
    ).dropna(subset=["customer_id"])


def detect_crawlers(
    spark: SparkSession,
    source_dir: str,
    daily_hours: int = 16,
    daily_events: int = 1000,
) -> DataFrame:
    """Find likely bots, whose traffic distorts sessions, funnels and view counts.

    A visitor is listed if on any day they were active in at least ``daily_hours`` distinct clock
    hours, or generated at least ``daily_events`` events.
    """
    hour = F.extract(F.lit("HOUR"), "event_at").alias("hour")
    events = Shop(spark, source_dir).events(
        "visitor_id", day_of("event_at").alias("day"), hour
    )
    # Count distinct hours with a bitmask (one bit per hour) to avoid an extra shuffle.
    active_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)")))
    by_day = events.dropna(subset=["visitor_id"]).groupBy("visitor_id", "day")
    by_visitor = by_day.agg(
        F.count("*").alias("events"), active_hours.alias("hours")
    ).groupBy("visitor_id")
    return by_visitor.agg(
        F.sum("events").alias("event_count"),
        F.count("*").alias("active_days"),
        F.max("hours").alias("peak_hours"),
        F.max("events").alias("peak_events"),
    ).where(
        (F.col("peak_hours") >= daily_hours) | (F.col("peak_events") >= daily_events)
    )


JOBS = (stitch_visitors, detect_crawlers)
