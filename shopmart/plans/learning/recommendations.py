"""Recommend products based on purchases by customers with the same favourite categories.

Each customer belongs to one audience per favourite category, plus a global audience of all
buyers. A product's score for a customer is its maximum across those audiences. Each audience
ranks its purchased products, and candidates are taken from the top of each ranking, with enough
extra to allow for products the customer already bought. This gives the exact top N without
scoring the full catalogue for every customer.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.operators.joins import materialize_lookup, join_null_safe
from shopmart.operators.olap import top_n
from shopmart.operators.ordering import with_running_sums
from shopmart.operators.skew import join_lookup
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

SUGGESTIONS_TABLE = "product_suggestions"
_MAX_FAVOURITE_CATEGORIES = 2
# Smoothing strength: at this audience size, audience and global popularity have equal weight.
_PRIOR_AUDIENCE_SIZE = 30
_RANKS_PER_ROW = 1000


def _get_distinct_purchases(shop: Shop, as_of: date) -> DataFrame:
    """Return the distinct catalogue products that each customer bought before ``as_of``."""
    sales = shop.sales().where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < as_of)
    )
    products = shop.table("shop_products").select("product_id", "category_id")
    purchases = sales.select("customer_id", "product_id").distinct()
    lines = shop.table("order_lines")
    return join_lookup(
        purchases, products, "product_id", "customer_id", "inner", keys_like=lines
    )


def _select_favourite_categories(
    category_counts: DataFrame, customer_count: int
) -> DataFrame:
    """Select each customer's top categories by TF-IDF, down-weighting widely bought ones."""
    buyer_counts = materialize_lookup(
        category_counts.groupBy("category_id").agg(F.count("*").alias("buyers"))
    )
    tf_idf = F.col("products") * F.log(customer_count / F.col("buyers"))
    order_by = [tf_idf.desc(), "category_id"]
    favourites = top_n(
        category_counts.join(buyer_counts, "category_id"),
        ["customer_id"],
        order_by,
        _MAX_FAVOURITE_CATEGORIES,
    )
    return favourites.select("customer_id", "category_id")


def _rank_products_by_audience(
    audience_purchases: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Score and rank products within each audience. The global audience has a null category."""
    purchase_counts = materialize(
        audience_purchases.groupBy("category_id", "product_id").count()
    )
    # Measure audience size in average-customer equivalents so heavy buyers do not inflate scores.
    average_purchases = popularity.agg(F.sum("share")).scalar()
    audience_totals = materialize_lookup(
        purchase_counts.groupBy("category_id").agg(F.sum("count").alias("purchases"))
    )
    score = (F.col("count") + _PRIOR_AUDIENCE_SIZE * F.col("share")) / (
        F.col("purchases") / average_purchases + _PRIOR_AUDIENCE_SIZE
    )
    product_stats = purchase_counts.join(audience_totals, "category_id").join(
        popularity, "product_id"
    )
    scores = product_stats.select(
        "category_id", "product_id", score.alias("score")
    ).unionByName(
        popularity.withColumnRenamed("share", "score"), allowMissingColumns=True
    )
    order_by = [F.desc("score"), "product_id"]
    return with_running_sums(scores, order_by, {"rank": F.lit(1)}, by=["category_id"])


def _get_candidate_ranks(audience_members: DataFrame, places: int) -> DataFrame:
    """Generate enough ranks per audience member to cover ``places`` unpurchased products."""
    max_rank = F.col("products") + places
    # Explode in two stages to avoid skew: customers with many purchases are spread across tasks.
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    )
    return (
        audience_members.withColumn("first", chunk_starts)
        .repartition(
            get_shuffle_partitions(audience_members.sparkSession),
            "customer_id",
            "first",
        )
        .select("customer_id", "category_id", ranks.alias("rank"))
    )


def build_recommendations(purchases: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` products that each customer has not bought yet."""
    purchases = materialize(purchases)
    category_counts = purchases.groupBy("customer_id", "category_id").agg(
        F.count("*").alias("products")
    )
    category_counts = materialize(category_counts)
    customer_totals = category_counts.groupBy("customer_id").agg(
        F.sum("products").alias("products")
    )
    customer_count = customer_totals.count()
    popularity = purchases.groupBy("product_id").agg(
        (F.count("*") / customer_count).alias("share")
    )
    popularity = materialize(popularity)
    favourites = materialize(
        _select_favourite_categories(category_counts, customer_count)
    )

    customer_products = purchases.drop("category_id")
    audience_purchases = join_lookup(
        customer_products, favourites, "customer_id", "product_id", "inner"
    )
    audience_members = favourites.join(customer_totals, "customer_id").unionByName(
        customer_totals, allowMissingColumns=True
    )
    candidate_ranks = _get_candidate_ranks(audience_members, places)
    rankings = _rank_products_by_audience(audience_purchases, popularity)
    # Purchases have null scores, so one aggregation both merges audiences and flags owned products.
    candidates = (
        join_null_safe(candidate_ranks, rankings, ["rank", "category_id"])
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .where(~F.col("is_owned"))
    )
    recommendations = top_n(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], places
    )
    return recommendations.select("customer_id", "place", "product_id", "score")


def recommend_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    places: int = 10,
) -> DataFrame:
    """Write each customer's recommendations to ``product_suggestions`` and return that table.

    ``score`` estimates the share of similar customers who bought the product before
    ``as_of``. Products that the customer already bought are excluded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        SUGGESTIONS_TABLE,
        build_recommendations(
            _get_distinct_purchases(Shop(spark, source_dir), as_of), places
        ),
    )
    warehouse.publish(suggestions_as_of=as_of.isoformat())
    return warehouse.read(SUGGESTIONS_TABLE)


JOBS = (recommend_products,)
