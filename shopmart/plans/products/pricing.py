"""Pricing reports: price realization, price index and price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.dates import month_of, calendar_months_between, quarter_of
from shopmart.functions.money import safe_divide
from shopmart.operators.history import lookup_as_of
from shopmart.plans.products.catalogue import LISTING_COLUMNS, price_history
from shopmart.plans.shop import Shop, line_totals
from shopmart.scratch import materialize


def price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of list value realized as net sales, per month and shelf state.

    Units are valued at the list price effective on the order date. ``markdowns`` is list value
    minus gross sales, and ``discounts`` is gross minus net sales. Sales without a positive
    quantity or an effective list price are excluded.
    """
    shop = Shop(spark, source_dir)
    sales = shop.spread_lines(
        shop.sales().where(F.col("quantity") > 0), "product_id", "order_date"
    )
    daily = sales.groupBy("product_id", "order_date").agg(
        *line_totals(), F.sum("gross_amount").alias("gross_sales")
    )
    listings = price_history(spark, source_dir)
    daily = materialize(daily)
    row_count = shop.row_count("order_lines")
    priced = lookup_as_of(
        daily, listings, ["product_id"], "order_date", LISTING_COLUMNS, row_count
    )
    list_value = F.sum(F.col("units") * F.col("list_price"))
    gross = F.sum("gross_sales")
    net = F.sum("net_sales")
    return (
        priced.dropna(subset=["list_price"])
        .groupBy(month_of("order_date").alias("order_month"), "shelf_state")
        .agg(
            F.sum("units").alias("units"),
            list_value.cast("double").alias("list_value"),
            (list_value - gross).cast("double").alias("markdowns"),
            (gross - net).cast("double").alias("discounts"),
            net.cast("double").alias("net_sales"),
            safe_divide(net, list_value).alias("realized_share"),
        )
    )


def price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a chained Fisher index (base 100) of the prices paid in each category.

    An average price also changes with the product mix, so this index compares each product with
    its own price in the previous month. Lines need a positive quantity and net amount to count.
    A month with no ``matched_products`` has no row and leaves the index unchanged.
    """
    shop = Shop(spark, source_dir)
    sales = shop.sales().where((F.col("quantity") > 0) & (F.col("net_amount") > 0))
    sales = shop.spread_lines(
        sales.dropna(subset=["product_id"]), "product_id", "order_month"
    )
    monthly = sales.groupBy("product_id", "order_month").agg(*line_totals())
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    previous = F.lag(F.struct("order_month", "units", "net_sales", "price")).over(
        product_window
    )
    matched = (
        shop.spread_lines(monthly, "product_id")
        .withColumn("price", safe_divide("net_sales", "units"))
        .withColumn("old", previous)
        .where(calendar_months_between("old.order_month", "order_month") == 1)
    )
    laspeyres = safe_divide(
        F.sum(F.col("price") * F.col("old.units")), F.sum("old.net_sales")
    )
    paasche = safe_divide(
        F.sum("net_sales"), F.sum(F.col("old.price") * F.col("units"))
    )
    links = (
        shop.with_product(matched, "category_id")
        .groupBy("category_id", "order_month")
        .agg(
            F.count("*").alias("matched_products"),
            F.sqrt(laspeyres * paasche).alias("link"),
        )
    )
    chained_index = F.product("link").over(
        Window.partitionBy("category_id").orderBy("order_month")
    )
    index_cols = {
        "monthly_change": F.col("link") - 1,
        "price_index": 100 * chained_index,
    }
    return links.withColumns(index_cols).drop("link")


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each category's percent change in unit sales per 1% change in list price.

    Regresses the log of quarterly units on the log of the quarter's first list price, with
    product fixed effects. Products whose price never changed have no within-product price
    variation and are excluded.
    """
    shop = Shop(spark, source_dir)
    keys = ["product_id", "quarter"]
    sales = shop.sales().withColumn("quarter", quarter_of("order_date"))
    units = sales.groupBy(*keys).agg(F.sum("quantity").alias("units"))
    listings = shop.table("price_snapshots").withColumn(
        "quarter", quarter_of("snapshot_on")
    )
    prices = listings.groupBy(*keys).agg(
        F.min_by("list_price", "snapshot_on").alias("price")
    )
    observations = units.join(prices, keys).where(
        (F.col("units") > 0) & (F.col("price") > 0)
    )

    log_price = F.log("price")
    log_units = F.log("units")
    count = F.count("*")
    products = observations.groupBy("product_id").agg(
        count.alias("observations"),
        (F.min("price") < F.max("price")).alias("was_repriced"),
        (F.covar_pop(log_price, log_units) * count).alias("covariation"),
        (F.var_pop(log_price) * count).alias("variation"),
    )
    repriced = products.where("was_repriced").join(
        shop.table("shop_products"), "product_id"
    )
    return repriced.groupBy("category_id").agg(
        F.count("*").alias("products"),
        F.sum("observations").alias("observations"),
        F.round(safe_divide(F.sum("covariation"), F.sum("variation")), 8).alias(
            "elasticity"
        ),
    )


JOBS = (price_realization, price_index, price_elasticity)
