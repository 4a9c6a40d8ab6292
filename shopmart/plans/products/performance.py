"""Product performance: rankings, sales shares, ABC/XYZ classification and slow movers."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide
from shopmart.operators import olap
from shopmart.operators.ordering import with_running_sums
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize


def _aggregate_net_sales(lines: DataFrame, *by: str) -> DataFrame:
    return lines.groupBy(*by).agg(F.sum("net_amount").alias("net_sales"))


def top_products(spark: SparkSession, source_dir: str, places: int = 3) -> DataFrame:
    """Return the best- and worst-selling catalogue products per category and year, with ties."""
    shop = Shop(spark, source_dir)
    sales = shop.gather_by_product(shop.sales(), ["order_year"], ["net_amount"])
    candidates = (
        _aggregate_net_sales(sales, "order_year", "product_id")
        .join(shop.table("shop_products"), "product_id")
        .withColumn("side", F.explode(F.lit(["best", "worst"])))
    )
    sort_key = F.when(F.col("side") == "best", -F.col("net_sales")).otherwise(
        F.col("net_sales")
    )
    group_cols = ["side", "order_year", "category_id"]
    return olap.top_n(candidates, group_cols, [sort_key], places, ties=True).select(
        *group_cols, "product_id", "place", F.col("net_sales").cast("double")
    )


def share_of_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's share of its category's net sales and of the total over all lines."""
    shop = Shop(spark, source_dir)
    products = shop.with_product(
        _aggregate_net_sales(shop.lines(), "product_id"), "category_id"
    )
    return olap.share_of_parent(products, ["category_id"], "net_sales").select(
        "product_id",
        "category_id",
        F.col("net_sales").cast("double"),
        F.col("share_of_parent").alias("share_of_category"),
        "share_of_total",
    )


def abc_classes(
    spark: SparkSession,
    source_dir: str,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products by net sales and classify each by the cumulative share of those above it.

    Class A covers the first ``a_share`` of net sales, B extends to ``b_share``, and C is the
    long tail.
    """
    lines = Shop(spark, source_dir).lines().dropna(subset=["product_id"])
    products = materialize(_aggregate_net_sales(lines, "product_id"))
    sums = {"place": F.lit(1), "so_far": F.col("net_sales")}
    ranked = with_running_sums(
        products, [F.desc("net_sales"), "product_id"], sums
    ).withColumns(
        {
            "before": F.col("so_far") - F.col("net_sales"),
            "overall": products.agg(F.sum("net_sales")).scalar(),
        }
    )
    # Multiply instead of dividing so rounding cannot misclassify a product exactly on a threshold.
    prior_sum = F.when(F.col("overall") < 0, -F.col("before")).otherwise(
        F.col("before")
    )
    total = F.nullif(F.abs("overall"), F.lit(0))
    abc_class = F.when(prior_sum < total * a_share, "A").when(
        prior_sum < total * b_share, "B"
    )
    return ranked.select(
        "product_id",
        F.col("net_sales").cast("double"),
        "place",
        safe_divide("before", "overall").alias("share_before"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def sales_by_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales per product tag, grouping untagged products under a null tag.

    ``net_sales`` attributes the full sale to each tag, so it is non-additive across tags.
    ``allocated_sales`` splits a sale evenly among its tags, so it sums to the year's net sales.
    """
    shop = Shop(spark, source_dir)
    tags = F.array_distinct(F.array_compact("tags")).alias("tags")
    sales = shop.spread_by_order(shop.lines_with_product(shop.sales(), tags))
    amount_per_tag = F.col("net_amount") / F.greatest(F.size("tags"), F.lit(1))
    tagged = sales.withColumn("share", amount_per_tag).withColumn(
        "tag", F.explode_outer("tags")
    )
    return tagged.groupBy("order_year", "tag").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("net_amount").cast("double").alias("net_sales"),
        F.sum("share").cast("double").alias("allocated_sales"),
    )


def slow_movers(spark: SparkSession, source_dir: str, idle_days: int = 90) -> DataFrame:
    """Return products in the latest snapshot that never sold or have not in ``idle_days`` days.

    Idle days are measured as of the latest order date. Only positive quantities count as sales.
    """
    shop = Shop(spark, source_dir)
    snapshots = shop.table("price_snapshots")
    listings = snapshots.groupBy("product_id").agg(
        F.max_by("list_price", "snapshot_on").alias("list_price"),
        F.min("snapshot_on").alias("first_listed_on"),
        F.max("snapshot_on").alias("last_listed_on"),
    )
    is_listed = F.col("last_listed_on") == snapshots.agg(F.max("snapshot_on")).scalar()
    sales_by_product = shop.sales().where(F.col("quantity") > 0).groupBy("product_id")
    as_of_date = shop.orders().agg(F.max("order_date")).scalar()
    return (
        listings.where(is_listed)
        .drop("last_listed_on")
        .join(
            sales_by_product.agg(F.max("order_date").alias("last_sold_on")),
            "product_id",
            "left",
        )
        .withColumn("idle_days", F.datediff(as_of_date, "last_sold_on"))
        .where(F.col("idle_days").isNull() | (F.col("idle_days") >= idle_days))
    )


def demand_variability(
    spark: SparkSession,
    source_dir: str,
    weeks: int = 52,
    x_limit: float = 0.5,
    y_limit: float = 1,
) -> DataFrame:
    """Classify products by demand variability (XYZ analysis) for safety stock planning.

    ``variation`` is the coefficient of variation of weekly units over the ``weeks`` weeks ending
    on the latest order date; weeks without sales count as 0. Class X (steady) extends to
    ``x_limit``, Y to ``y_limit``, and Z (erratic) is the rest. Only positive quantities count.
    """
    shop = Shop(spark, source_dir)
    as_of_date = shop.orders().agg(F.max("order_date")).scalar()
    weekly = (
        shop.sales()
        .withColumn("age", F.floor(F.datediff(as_of_date, "order_date") / 7))
        .where(
            (F.col("age") < weeks)
            & (F.col("quantity") > 0)
            & F.col("product_id").isNotNull()
        )
        .groupBy("product_id", "age")
        .agg(F.sum("quantity").cast("decimal(17,0)").alias("units"))
    )
    # Weeks without sales contribute 0 to both sums, so no gap filling is needed.
    units = F.sum("units")
    sum_squares = F.sum(F.col("units") * F.col("units"))
    products = weekly.groupBy("product_id").agg(
        F.count("*").alias("selling_weeks"),
        safe_divide(units, F.lit(weeks)).alias("mean_units"),
        safe_divide(F.sqrt(weeks * sum_squares - units * units), units).alias(
            "variation"
        ),
    )
    variation = F.col("variation")
    xyz_class = (
        F.when(variation <= x_limit, "X").when(variation <= y_limit, "Y").otherwise("Z")
    )
    return products.withColumn("xyz_class", xyz_class)


JOBS = (
    top_products,
    share_of_parent,
    abc_classes,
    sales_by_tag,
    slow_movers,
    demand_variability,
)
