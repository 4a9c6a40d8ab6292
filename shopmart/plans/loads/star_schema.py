"""Full load of the shop's source extracts into a persisted star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import date_key
from shopmart.operators.calendar import date_dimension
from shopmart.operators.dimensions import (
    UNKNOWN_KEY,
    build_dimension,
    resolve_foreign_key,
)
from shopmart.operators.olap import drill_across
from shopmart.operators.quality import validate
from shopmart.operators.star import StarSchema, query_star
from shopmart.plans.products.catalogue import build_product_dimension
from shopmart.plans.shop import Shop, line_totals, with_net_amount
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

SOURCES = (
    "order_lines",
    "shop_orders",
    "shop_customers",
    "shop_countries",
    "shop_products",
    "product_categories",
)
_DIMENSIONS = ("date", "customer", "product")
_LINE_KEYS = ("line_id", "order_id", "customer_key", "product_key", "date_key")
_LINE_VALUES = (
    "quantity",
    "gross_amount",
    "discount_rate",
    "tax_rate",
    "shipped_on",
    "is_returned",
)


def _build_customer_dimension(shop: Shop) -> DataFrame:
    return build_dimension(
        shop.table("shop_customers").withColumnRenamed("customer_id", "customer_key"),
        lookups={"country_code": shop.table("shop_countries")},
        key="customer_key",
        attributes=[
            "account_no",
            "customer_name",
            "segment",
            "country_code",
            "country_name",
            "region_name",
            "signed_up_on",
        ],
    )


def _build_order_headers(shop: Shop) -> DataFrame:
    headers = shop.orders().select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        date_key("order_date").alias("date_key"),
        "order_date",
        "order_month",
        "channel",
        "ship_country",
        "order_status",
        "shipping_fee",
        "header_total",
    )
    customers = shop.table("shop_customers").withColumnRenamed(
        "customer_id", "customer_key"
    )
    return resolve_foreign_key(headers, customers, "customer_key", "order_id")


def _validate_lines(shop: Shop, headers: DataFrame) -> DataFrame:
    """Return order lines with their dimension keys and data quality results."""
    products = shop.table("shop_products").withColumnRenamed(
        "product_id", "product_key"
    )
    order_attrs = headers.select(
        "order_id", "customer_key", "date_key", "order_month", "channel"
    )
    lines = shop.join_by_order(
        shop.lines(by_order=True).drop("net_amount"), order_attrs, "left"
    )
    key_cols = {"product_key": F.col("product_id")}
    raw_lines = shop.table("order_lines").withColumns(key_cols)
    lines = resolve_foreign_key(
        lines.withColumns(key_cols), products, "product_key", "line_id", raw_lines
    )
    rate = F.col("discount_rate")
    rules = {
        "order_known": F.col("order_month").isNotNull(),
        "discount_in_range": rate.isNull() | rate.between(0, 1),
    }
    return validate(with_net_amount(lines), rules)


def _write_facts(shop: Shop, warehouse: Warehouse) -> None:
    """Write both fact tables, the rejected lines, and a date dimension covering the fact dates."""
    headers = materialize(_build_order_headers(shop))
    columns = [*_LINE_KEYS, "order_month", "channel", *_LINE_VALUES, "net_amount"]
    line_count = shop.row_count("order_lines")
    order_count = shop.row_count("shop_orders")
    rejected = warehouse.replace_with_accepted(
        "fact_sales", _validate_lines(shop, headers), columns, "order_month", line_count
    ).select(
        "line_id",
        "order_id",
        "product_id",
        "order_month",
        *_LINE_VALUES,
        "failed_rules",
    )

    sales = warehouse.read("fact_sales")
    order_totals = shop.spread_by_order(sales).groupBy("order_id").agg(*line_totals())
    orders = headers.join(order_totals, "order_id", "left")
    orders = orders.fillna(0, ["line_count", "units", "net_sales"])
    fact_dates = shop.orders().select("order_date").union(sales.select("shipped_on"))
    run_concurrently(
        shop.spark,
        lambda: warehouse.replace("fact_orders", orders, "order_month", order_count),
        lambda: warehouse.replace("rejected_lines", rejected),
        lambda: warehouse.replace("dim_date", date_dimension(fact_dates, "order_date")),
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's monthly control totals. Lines without an order have a null month."""
    orders = warehouse.read("fact_orders").select(
        "order_month", F.lit(1).alias("order_count")
    )
    rejected = warehouse.read("rejected_lines").select(
        "order_month", F.lit(1).alias("rejected_lines")
    )
    sales = warehouse.read("fact_sales").select(
        "order_month",
        F.lit(1).alias("loaded_lines"),
        (F.col("customer_key") == UNKNOWN_KEY)
        .cast("int")
        .alias("unknown_customer_lines"),
        (F.col("product_key") == UNKNOWN_KEY)
        .cast("int")
        .alias("unknown_product_lines"),
        F.col("quantity").alias("units"),
        F.col("net_amount").alias("net_sales"),
    )
    return drill_across([orders, sales, rejected], ["order_month"]).select(
        "order_month",
        "order_count",
        "loaded_lines",
        "rejected_lines",
        "unknown_customer_lines",
        "unknown_product_lines",
        "units",
        F.col("net_sales").cast("double"),
    )


def write_star_schema(shop: Shop, warehouse: Warehouse) -> None:
    """Write and publish the star schema, unless it was already loaded from the same extracts."""
    spark = shop.spark
    source_fingerprint = shop.stamp(SOURCES)
    if warehouse.progress.get("star_loaded_from") == source_fingerprint:
        return
    run_concurrently(
        spark,
        lambda: _write_facts(shop, warehouse),
        lambda: warehouse.replace("dim_customer", _build_customer_dimension(shop)),
        lambda: warehouse.replace(
            "dim_product", build_product_dimension(spark, shop.source_dir)
        ),
    )
    warehouse.publish(star_loaded_from=source_fingerprint)


def load_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the extracts into a persisted star schema and return its monthly control totals.

    Writes ``dim_date``, ``dim_customer``, ``dim_product``, ``fact_sales`` and ``fact_orders``.
    Lines without an order or with a discount outside 0 to 1 go to ``rejected_lines`` with their
    failed rules, so every source line ends up in exactly one table. All six tables are
    published together.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    write_star_schema(Shop(spark, source_dir), warehouse)
    return compute_control_totals(warehouse)


def read_star_schema(warehouse: Warehouse) -> StarSchema:
    """Read the sales fact table with its date, customer and product dimensions."""
    dimensions = {f"{name}_key": warehouse.read(f"dim_{name}") for name in _DIMENSIONS}
    measures = {
        "line_count": F.count("*"),
        "order_count": F.count_distinct("order_id"),
        "known_buyers": F.count_distinct(F.nullif("customer_key", F.lit(UNKNOWN_KEY))),
        "units": F.sum("quantity"),
        "net_sales": F.sum("net_amount").cast("double"),
    }
    return StarSchema(
        warehouse.read("fact_sales"), dimensions, measures, row_id="line_id"
    )


def query_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    by: Sequence[str] = ("year", "department", "region_name"),
    measures: Sequence[str] = ("order_count", "units", "net_sales"),
    where: Mapping[str, Any] | None = None,
    having: Column | str | None = None,
) -> DataFrame:
    """Query the persisted star schema, loading it first if the extracts have changed.

    The default query returns sales by department, year and customer region. A filter on
    ``order_month`` enables partition pruning.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    write_star_schema(shop, warehouse)
    star = read_star_schema(warehouse)
    if "order_count" in measures:
        star = replace(star, arrange=shop.spread_by_order)
    return query_star(star, by, measures, where, having)


JOBS = (load_warehouse, query_warehouse)
