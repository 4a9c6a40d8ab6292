"""Market basket analysis and category affinity across consecutive orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide
from shopmart.operators import baskets
from shopmart.operators.ordering import with_next_value
from shopmart.plans.shop import Shop


def basket_pairs(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return support, confidence and lift for product pairs in at least ``min_orders`` orders."""
    shop = Shop(spark, source_dir)
    lines = shop.spread_by_order(shop.table("order_lines"))
    return baskets.find_frequent_pairs(
        lines, "order_id", "product_id", min_orders
    ).withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b", "baskets": "pair_orders"}
    )


def association_rules(
    spark: SparkSession,
    source_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules that predict another product in an order from a frequent itemset."""
    lines = Shop(spark, source_dir).table("order_lines")
    rules = baskets.association_rules(
        lines, "order_id", "product_id", min_support, min_confidence
    )
    return rules.withColumnRenamed("baskets", "order_count")


def next_order_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute category transition rates between each customer's consecutive orders.

    A transition, counted in ``step_count``, pairs an order with the same customer's next order.
    ``follow_rate`` is the share of transitions from ``from_category`` whose next order
    contains ``to_category``.
    """
    shop = Shop(spark, source_dir)
    orders = (
        shop.orders()
        .select("order_id", "customer_id", "ordered_at")
        .dropna(subset=["customer_id"])
        .join(shop.order_categories(), "order_id", "left")
    )
    categories = F.coalesce("categories", F.array())
    transitions = with_next_value(
        orders, "customer_id", ["ordered_at", "order_id"], categories, "next"
    )
    # Add a null sentinel target to every transition; its count is the total per source category.
    targets = F.array_union("next", F.array(F.lit(None)))
    counts = (
        transitions.withColumn("targets", targets)
        .withColumn("from_category", F.explode("categories"))
        .dropna(subset=["from_category"])
        .withColumn("to_category", F.explode("targets"))
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    total_transitions = F.max("step_count").over(Window.partitionBy("from_category"))
    rates = counts.withColumn(
        "follow_rate", safe_divide("step_count", total_transitions)
    )
    return rates.dropna(subset=["to_category"])


JOBS = (basket_pairs, association_rules, next_order_affinity)
