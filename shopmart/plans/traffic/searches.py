"""Site search analytics: frequent terms and search outcomes. Terms are trimmed and lowercased."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide
from shopmart.functions.records import extract_json_string
from shopmart.functions.text import trim_lower
from shopmart.operators.ordering import with_next_value
from shopmart.operators.sketches import find_frequent_items
from shopmart.plans.shop import Shop
from shopmart.plans.traffic.visits import SESSION_GAP


def _search_term() -> Column:
    term = trim_lower(extract_json_string("props", "q"))
    return F.when(F.col("event_type") == "search", term).alias("term")


def frequent_searches_approx(
    spark: SparkSession, source_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the terms that make up at least ``share`` of all searches, using one small sketch.

    The error in each count is less than ``error`` times the total number of searches.
    """
    events = Shop(spark, source_dir).events("event_type", _search_term())
    searches = events.where(F.col("event_type") == "search")
    return find_frequent_items(searches, "term", share, error).toDF(
        "term", "searches", "total_searches"
    )


def search_outcomes(
    spark: SparkSession, source_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count search outcomes per term, to identify terms that perform poorly.

    A search counts as ``found`` if the next event is a product view or cart addition, as
    ``retried`` if it is another search, and as ``abandoned`` if nothing follows within ``gap``.
    """
    events = Shop(spark, source_dir).events(
        "visitor_id", "event_at", "event_type", _search_term()
    )
    events = events.dropna(subset=["visitor_id"])
    event_struct = F.struct("event_at", "event_type")
    with_next = with_next_value(
        events, "visitor_id", ["event_at", "event_id"], event_struct, "next"
    )
    is_same_session = F.col("next.event_at") - F.col("event_at") <= F.lit(gap)
    next_event_type = F.when(is_same_session, F.col("next.event_type"))
    by_term = with_next.dropna(subset=["term"]).groupBy("term")
    return by_term.agg(
        F.count("*").alias("searches"),
        F.count_if(next_event_type.isin("view", "cart")).alias("found"),
        F.count_if(next_event_type == "search").alias("retried"),
        F.count_if(next_event_type.isNull()).alias("abandoned"),
    ).withColumn("success_rate", safe_divide("found", "searches"))


JOBS = (frequent_searches_approx, search_outcomes)
