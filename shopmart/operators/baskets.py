"""Market basket analysis. A basket is the set of distinct non-null items under one key."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide, total
from shopmart.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    aggregate_for_skew_join,
)
from shopmart.operators.olap import top_n
from shopmart.operators.pairs import (
    CHUNK_SIZE,
    chunk_members,
    generate_group_pairs,
    estimate_pair_count,
)
from shopmart.operators.partitioning import TASK_ROWS, spread
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize

# How many of the largest baskets are tracked in the membership bitmask.
_MASK_BITS = 63


def _get_distinct_basket_items(
    df: DataFrame, basket_col: str, item_col: str
) -> DataFrame:
    return materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )


def _find_large_baskets(basket_sizes: DataFrame, chunk_size: int) -> DataFrame:
    """Return the ``count`` of multi-chunk baskets, plus the largest baskets with a mask ``bit``."""
    largest = top_n(basket_sizes, [], [F.desc("count"), "basket"], _MASK_BITS)
    basket_bits = largest.select(
        "basket", "count", F.expr("shiftleft(1L, place - 1)").alias("bit")
    )
    combined = basket_bits.unionByName(
        basket_sizes.where(F.col("count") > chunk_size), allowMissingColumns=True
    )
    return materialize_lookup(
        combined.groupBy("basket", "count").agg(F.max("bit").alias("bit"))
    )


def _count_pairs(chunks: DataFrame, min_count: int) -> DataFrame:
    """Count the ``baskets`` containing each item pair, keeping counts of at least ``min_count``."""
    shared_bits = F.bit_count(F.col("low.bits").bitwiseAND(F.col("high.bits")))
    # Only a pair of two very frequent items can overload a task, so only those pairs are salted.
    salt_count = F.least("low.salts", "high.salts")
    pairs = generate_group_pairs(chunks, "basket")
    pairs = pairs.where(F.col("low.is_unmarked") | (shared_bits >= min_count)).select(
        F.col("low.item").alias("item_a"),
        F.col("high.item").alias("item_b"),
        F.when(salt_count > 1, F.pmod(F.xxhash64("basket"), salt_count)).alias("salt"),
        "low.is_unmarked",
        shared_bits.alias("marked"),
    )
    salted_key = ["item_a", "item_b", "salt"]
    return (
        spread(pairs, salted_key, estimate_pair_count(chunks))
        .groupBy(salted_key)
        .agg(
            F.count_if("is_unmarked").alias("unmarked"), F.max("marked").alias("marked")
        )
        .where(
            F.col("salt").isNotNull()
            | (F.col("unmarked") + F.col("marked") >= min_count)
        )
        .groupBy("item_a", "item_b")
        .agg((F.sum("unmarked") + F.max("marked")).alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )


def find_frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_count: int,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Compute support, confidence and lift for item pairs in at least ``min_count`` baskets.

    Two optimizations prune most candidate pairs without changing the result. First, infrequent
    items are dropped. Second, the largest baskets are counted without generating pairs: each item
    has a bitmask of its membership in them, and a pair's count includes the bits set in both
    masks. To find pairs that co-occur only in these baskets, each one generates pairs only from
    items that also appear in at least ``min_count - 1`` larger baskets.
    """
    basket_items = _get_distinct_basket_items(df, basket_col, item_col)
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    with_bits = basket_items.join(
        _find_large_baskets(basket_sizes, chunk_size), "basket", "left"
    )
    items = with_bits.groupBy("item").agg(
        F.count("*").alias("baskets"), total("bit").alias("bits")
    )
    items = materialize(items.where(F.col("baskets") >= min_count))
    item_count, row_count = items.agg(F.count("*"), F.sum("baskets")).first()

    has_no_bit = F.col("bit").isNull()
    larger_basket_count = F.bit_count(F.col("bits").bitwiseAND(F.col("bit") - 1))
    salt_count = F.ceil(F.col("baskets") / TASK_ROWS).alias("salts")
    members = (
        join_lookup(
            with_bits, items, "item", "basket", "inner", basket_items, item_count
        )
        .where(has_no_bit | (larger_basket_count >= min_count - 1))
        .withColumn(
            "member",
            F.struct("item", "bits", has_no_bit.alias("is_unmarked"), salt_count),
        )
    )
    chunks = chunk_members(members, "basket", "member", "count", chunk_size, row_count)

    items = broadcast_if_small(items, item_count)
    pair_counts = (
        _count_pairs(chunks, min_count)
        .join(items.select("item", "baskets").toDF("item_a", "baskets_a"), "item_a")
        .join(items.select("item", "baskets").toDF("item_b", "baskets_b"), "item_b")
        .withColumn("all_baskets", basket_sizes.agg(F.count("*")).scalar())
    )
    return pair_counts.select(
        "item_a",
        "item_b",
        "baskets",
        safe_divide("baskets", "all_baskets").alias("support"),
        safe_divide("baskets", "baskets_a").alias("confidence_a_to_b"),
        safe_divide("baskets", "baskets_b").alias("confidence_b_to_a"),
        (
            safe_divide("baskets", "baskets_a")
            / safe_divide("baskets_b", "all_baskets")
        ).alias("lift"),
    )


def association_rules(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine ``antecedent -> consequent`` rules from frequent itemsets of any size with FP-growth.

    Infrequent items are dropped before baskets are collected into arrays. This bounds each array
    at the mean basket size divided by ``min_support``, however large the original basket.
    """
    basket_items = _get_distinct_basket_items(df, basket_col, item_col)
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(math.ceil(Fraction(str(min_support)) * basket_count), 1)
    items = aggregate_for_skew_join(
        basket_items, ["item"], F.count("*").alias("item_baskets")
    )
    items = materialize_lookup(items.where(F.col("item_baskets") >= min_count))
    grouped_items = basket_items.join(items, "item", "left_semi").groupBy("basket")
    baskets = materialize(
        grouped_items.agg(F.collect_list("item").alias("items")).select("items")
    )

    # Subtract 0.5 so that floating-point error cannot raise the count threshold by one.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    itemsets = materialize(
        itemsets.select(F.sort_array("items"), "freq").toDF("items", "baskets")
    )
    rules = (
        itemsets.select("*", F.explode("items").alias("item"))
        .withColumn("antecedent", F.array_except("items", F.array("item")))
        .join(itemsets.toDF("antecedent", "antecedent_baskets"), "antecedent")
        .join(items, "item")
        .withColumn("confidence", safe_divide("baskets", "antecedent_baskets"))
    )
    return rules.where(F.col("confidence") >= min_confidence).select(
        "antecedent",
        F.col("item").alias("consequent"),
        "baskets",
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
        "confidence",
        (F.col("confidence") / safe_divide("item_baskets", F.lit(basket_count))).alias(
            "lift"
        ),
    )
