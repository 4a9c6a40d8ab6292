"""Customer value and RFM segmentation. Excludes guests but includes unregistered customer ids."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.money import as_doubles, safe_divide
from shopmart.operators.olap import top_n
from shopmart.operators.quantiles import exact_quantiles
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
QUINTILES = {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}


def _compute_customer_totals(orders: DataFrame) -> DataFrame:
    by_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("order_count"),
        F.sum("net_sales").alias("net_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's net sales, first and last order dates and mean days between orders."""
    active_days = F.datediff("last_order_date", "first_order_date")
    return _compute_customer_totals(Shop(spark, source_dir).order_sales()).select(
        "customer_id",
        "order_count",
        F.col("net_sales").cast("double"),
        safe_divide("net_sales", "order_count").alias("net_per_order"),
        "first_order_date",
        "last_order_date",
        safe_divide(active_days, F.col("order_count") - 1).alias("mean_days_between"),
    )


def top_customers(spark: SparkSession, source_dir: str, places: int = 100) -> DataFrame:
    """Return the top customers by net sales, with names. Ties go to the lower customer id."""
    shop = Shop(spark, source_dir)
    totals = _compute_customer_totals(shop.order_sales())
    top_ranked = top_n(totals, [], [F.desc("net_sales"), "customer_id"], places)
    return top_ranked.join(shop.table("shop_customers"), "customer_id", "left").select(
        "place",
        "customer_id",
        "customer_name",
        "segment",
        "order_count",
        F.col("net_sales").cast("double"),
    )


def compute_rfm_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, order count and net sales from orders before ``as_of``."""
    return _compute_customer_totals(orders.where(F.col("order_date") < as_of)).select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("net_sales").alias("monetary"),
    )


def compute_rfm_scores(
    measures: DataFrame, cutoffs: Mapping[str, Sequence[Decimal | float]]
) -> DataFrame:
    """Score each measure from 1 to 5 by how many of its four cutoffs the value exceeds.

    Unlike ``ntile``, cutoffs need no global sort and give equal values equal scores.
    """

    def count_cutoffs_below(name: str) -> Column:
        return sum(
            ((F.col(name) > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            F.lit(0),
        )

    scores = {
        "r_score": 5 - count_cutoffs_below("recency_days"),
        "f_score": 1 + count_cutoffs_below("frequency"),
        "m_score": 1 + count_cutoffs_below("monetary"),
    }
    return measures.withColumns(scores).withColumns(as_doubles("monetary"))


def _compute_exact_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    measures = materialize(compute_rfm_measures(orders, as_of))
    unpivoted = measures.unpivot([], list(RFM_COLUMNS), "measure", "value")
    quintiles = exact_quantiles(
        unpivoted, ["measure"], "value", QUINTILES, interpolate=False
    )
    return compute_rfm_scores(
        measures, {measure: cutoffs for measure, *cutoffs in quintiles.collect()}
    )


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 12, 1),
) -> DataFrame:
    """Score customers on recency, frequency and monetary value (RFM) using exact quintiles.

    The scores are stored in ``customer_segments``; the best ``rfm_cell`` is 555.
    """
    scored = _compute_exact_rfm_scores(Shop(spark, source_dir).order_sales(), as_of)
    rfm_cell = F.format_string("%d%d%d", "r_score", "f_score", "m_score")

    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace("customer_segments", scored.withColumn("rfm_cell", rfm_cell))
    warehouse.publish(segments_as_of=as_of.isoformat())
    return warehouse.read("customer_segments")


def rfm_scores_approx(
    spark: SparkSession,
    source_dir: str,
    as_of: date = date(2025, 1, 1),
    rank_error: float = 0.001,
) -> DataFrame:
    """Score customers on recency, frequency and monetary value using approximate quintiles.

    The measures are exact. Each cutoff has a relative rank error of at most ``rank_error``.
    """
    measures = compute_rfm_measures(Shop(spark, source_dir).order_sales(), as_of)
    measures = materialize(measures.withColumns(as_doubles("monetary")))
    cutoffs = measures.approxQuantile(RFM_COLUMNS, list(QUINTILES.values()), rank_error)
    return compute_rfm_scores(measures, dict(zip(RFM_COLUMNS, cutoffs)))


def _segment_name() -> Column:
    """Map recency and frequency scores to a marketing segment name."""
    r_score = F.col("r_score")
    f_score = F.col("f_score")
    return (
        F.when((r_score >= 4) & (f_score >= 4), "champion")
        .when((r_score >= 3) & (f_score >= 3), "loyal")
        .when(r_score >= 3, "promising")
        .when(f_score >= 3, "at_risk")
        .otherwise("dormant")
    )


def segment_migration(
    spark: SparkSession,
    source_dir: str,
    since: date = date(2024, 6, 1),
    as_of: date = date(2024, 12, 1),
) -> DataFrame:
    """Count customers per segment transition between two dates.

    Segments are derived from the recency and frequency scores on each date. Customers with no
    purchases before ``since`` start as ``new``.
    """
    orders = (
        Shop(spark, source_dir)
        .order_sales()
        .select("customer_id", "order_date", "net_sales")
    )
    score_as_of = partial(_compute_exact_rfm_scores, materialize(orders))
    before, after = run_concurrently(
        spark, lambda: score_as_of(since), lambda: score_as_of(as_of)
    )
    transitions = after.select("customer_id", _segment_name().alias("to_segment")).join(
        before.select("customer_id", _segment_name().alias("from_segment")),
        "customer_id",
        "left",
    )
    counts = transitions.fillna("new").groupBy("from_segment", "to_segment").count()
    from_segment_size = F.sum("count").over(Window.partitionBy("from_segment"))
    shares = counts.withColumn(
        "share_of_segment", safe_divide("count", from_segment_size)
    )
    return shares.withColumnRenamed("count", "customers")


JOBS = (
    customer_value,
    top_customers,
    segment_customers,
    rfm_scores_approx,
    segment_migration,
)
