"""Product dimension, category hierarchy and change history from catalogue snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import is_in_dates
from shopmart.functions.money import as_doubles
from shopmart.functions.text import trim_upper
from shopmart.operators import history
from shopmart.operators.dimensions import (
    UNKNOWN,
    add_unknown_member,
    enrich_with_lookup,
)
from shopmart.operators.graph import build_ancestor_paths, count_distinct_per_subtree
from shopmart.operators.olap import drill_across
from shopmart.plans.shop import Shop

LISTING_COLUMNS = ("list_price", "shelf_state")


def _build_category_paths(shop: Shop) -> DataFrame:
    return build_ancestor_paths(
        shop.table("product_categories"), "category_id", "parent_id"
    )


def build_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension with normalized brands and full category paths.

    ``department`` is the root category of the path. Adds the Unknown member.
    """
    shop = Shop(spark, source_dir)
    path_names = F.col("path.category_name")
    categories = _build_category_paths(shop).select(
        "category_id",
        F.element_at(path_names, 1).alias("category"),
        F.element_at(path_names, -1).alias("department"),
        F.array_join(F.reverse(path_names), " > ").alias("category_path"),
        F.size(path_names).alias("category_depth"),
    )
    products = shop.table("shop_products").select(
        F.col("product_id").alias("product_key"),
        "sku",
        F.coalesce(trim_upper("brand"), F.lit(UNKNOWN)).alias("brand"),
        "list_price",
        "category_id",
    )
    defaults = {"category_depth": 0}
    dimension = (
        enrich_with_lookup(products, categories, "category_id")
        .drop("category_id")
        .fillna(defaults)
    )
    return add_unknown_member(dimension, "product_key", defaults)


def category_tree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up net sales and distinct orders for each category, including all its descendants."""
    shop = Shop(spark, source_dir)
    ancestors = F.explode("path.category_id").alias("ancestor")
    closure = _build_category_paths(shop).select("category_id", ancestors)
    subtree_sizes = closure.select("ancestor", F.lit(1).alias("subtree_size"))

    lines = shop.lines_with_product(shop.lines(), "category_id")
    category_sales = lines.groupBy("category_id").agg(F.sum("net_amount").alias("net"))
    sales = category_sales.join(closure, "category_id").select(
        "ancestor",
        F.when(F.col("category_id") == F.col("ancestor"), F.col("net")).alias(
            "own_sales"
        ),
        F.col("net").alias("subtree_sales"),
    )
    # Unlike sales, order counts are non-additive because an order can span several branches.
    orders = count_distinct_per_subtree(
        shop.line_categories(), closure, "category_id", "order_id"
    )
    orders = orders.withColumnRenamed("count", "subtree_orders")
    return (
        drill_across([subtree_sizes, sales, orders], ["ancestor"])
        .withColumns(as_doubles("own_sales", "subtree_sales"))
        .withColumnRenamed("ancestor", "category_id")
    )


def diff_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the two latest catalogue snapshots."""
    snapshots = Shop(spark, source_dir).table("price_snapshots")
    latest_rows = (
        snapshots.select("snapshot_on")
        .distinct()
        .orderBy(F.desc("snapshot_on"))
        .take(2)
    )
    snapshot_dates = [row.snapshot_on for row in latest_rows]
    old, new = (
        snapshots.where(is_in_dates("snapshot_on", dates))
        .select("product_id", *LISTING_COLUMNS)
        .distinct()
        for dates in (snapshot_dates[1:], snapshot_dates[:1])
    )
    return history.diff_snapshots(old, new, ["product_id"]).select(
        "product_id",
        "change_type",
        F.col("old.list_price").alias("old_price"),
        F.col("new.list_price").alias("new_price"),
        F.col("old.shelf_state").alias("old_state"),
        F.col("new.shelf_state").alias("new_state"),
    )


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD2 history of each product's price and shelf state, with gaps while delisted."""
    shop = Shop(spark, source_dir)
    snapshots = shop.spread_extract(
        shop.table("price_snapshots"), "price_snapshots", "product_id"
    )
    return history.snapshots_to_scd2(
        snapshots, ["product_id"], LISTING_COLUMNS, "snapshot_on"
    )


JOBS = (build_product_dimension, category_tree_rollup, diff_snapshots, price_history)
