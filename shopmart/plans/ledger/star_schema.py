"""Dimension and fact tables for the trade ledger.

The ledger stores money as doubles, so amounts and rates are rounded half up to two decimals
before any arithmetic. Values that are non-finite or overflow their type become null.
Ledger lines have no primary key, so they are never deduplicated, even when identical.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import date_key, day_of, month_of
from shopmart.functions.money import AMOUNT_TYPE, RATE_TYPE, total
from shopmart.operators.calendar import date_dimension
from shopmart.operators.dimensions import (
    UNKNOWN_KEY,
    build_dimension,
    resolve_foreign_key,
)
from shopmart.operators.skew import salted_join
from shopmart.sources.tables import read_table, with_row_no


def read_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ledger lines with warehouse column names, decimal amounts and unvalidated keys."""
    return with_row_no(read_table(spark, source_dir, "lineitem")).select(
        "row_no",
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("product_key"),
        F.col("l_suppkey").alias("supplier_key"),
        day_of("l_shipdate").alias("ship_date"),
        F.col("l_quantity").try_cast("bigint").alias("quantity"),
        F.col("l_extendedprice").try_cast(AMOUNT_TYPE).alias("gross_amount"),
        F.col("l_discount").try_cast(RATE_TYPE).alias("discount_rate"),
        F.col("l_tax").try_cast(RATE_TYPE).alias("tax_rate"),
        F.col("l_returnflag").eqNullSafe("R").alias("is_returned"),
    )


def ledger_net_amount() -> Column:
    """Return a ledger line's amount after discount, or null if the discount is null."""
    return F.col("gross_amount") * (1 - F.col("discount_rate"))


def read_ledger_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ledger order headers with warehouse column names and an unvalidated customer key."""
    order_date = day_of("o_orderdate")
    return read_table(spark, source_dir, "orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_key"),
        date_key(order_date).alias("date_key"),
        order_date.alias("order_date"),
        F.col("o_orderstatus").alias("status"),
        F.col("o_orderpriority").alias("priority"),
        F.col("o_totalprice").try_cast(AMOUNT_TYPE).alias("header_total"),
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count``, ``quantity`` and ``net_amount`` by order; sums ignore nulls."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        total(ledger_net_amount()).alias("net_amount"),
    )


def read_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``nation`` and ``region`` for each ``nation_key``."""
    nations = read_table(spark, source_dir, "nation").toDF(
        "nation_key", "nation", "region_key"
    )
    regions = read_table(spark, source_dir, "region").toDF("region_key", "region")
    return nations.join(regions, "region_key", "left").drop("region_key")


def build_date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a contiguous date dimension spanning all order and ship dates."""
    order_dates = read_ledger_orders(spark, source_dir).select("order_date")
    ship_dates = read_ledger_lines(spark, source_dir).select("ship_date")
    return date_dimension(order_dates.union(ship_dates), "order_date")


def build_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension with denormalized nation and region, plus the Unknown member."""
    customers = read_table(spark, source_dir, "customer").select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("name"),
        F.col("c_mktsegment").alias("segment"),
        F.col("c_nationkey").alias("nation_key"),
    )
    lookups = {"nation_key": read_geography(spark, source_dir)}
    attributes = ["name", "segment", "nation", "region"]
    return build_dimension(customers, lookups, "customer_key", attributes)


def build_supplier_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the supplier dimension with denormalized nation and region, plus the Unknown member."""
    suppliers = read_table(spark, source_dir, "supplier").select(
        F.col("s_suppkey").alias("supplier_key"),
        F.col("s_name").alias("name"),
        F.col("s_nationkey").alias("nation_key"),
    )
    lookups = {"nation_key": read_geography(spark, source_dir)}
    return build_dimension(
        suppliers, lookups, "supplier_key", ["name", "nation", "region"]
    )


def build_part_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension with brand, category, size and price, plus the Unknown member."""
    parts = read_table(spark, source_dir, "part").select(
        F.col("p_partkey").alias("product_key"),
        F.col("p_name").alias("name"),
        F.col("p_brand").alias("brand"),
        F.col("p_type").alias("category"),
        F.col("p_size").alias("size"),
        F.col("p_retailprice").try_cast(AMOUNT_TYPE).alias("list_price"),
    )
    return build_dimension(parts, {}, "product_key", parts.columns[1:])


def _resolve_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = (
        read_table(spark, source_dir, "customer")
        .select("c_custkey")
        .toDF("customer_key")
    )
    return resolve_foreign_key(
        read_ledger_orders(spark, source_dir), customers, "customer_key", "order_id"
    )


def _resolve_line_keys(source_lines: DataFrame, source_dir: str) -> DataFrame:
    spark = source_lines.sparkSession
    parts = (
        read_table(spark, source_dir, "part").select("p_partkey").toDF("product_key")
    )
    suppliers = (
        read_table(spark, source_dir, "supplier")
        .select("s_suppkey")
        .toDF("supplier_key")
    )
    lines = resolve_foreign_key(source_lines, parts, "product_key", "row_no")
    return resolve_foreign_key(lines, suppliers, "supplier_key", "row_no", source_lines)


def build_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the line-level fact table with dimension keys and decimal amounts.

    All lines are retained: unmatched foreign keys map to the Unknown member. Unless there are
    very many unmatched keys, the lines are shuffled only for the join to orders.
    """
    source_lines = read_ledger_lines(spark, source_dir)
    lines, orders = run_concurrently(
        spark,
        lambda: _resolve_line_keys(source_lines, source_dir),
        lambda: _resolve_order_keys(spark, source_dir),
    )
    return salted_join(
        lines, orders, "order_id", "row_no", keys_like=source_lines
    ).select(
        "order_id",
        "line_number",
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY)).alias("customer_key"),
        "product_key",
        "supplier_key",
        date_key("order_date").alias("date_key"),
        "order_date",
        month_of("order_date").alias("order_month"),
        "ship_date",
        "quantity",
        "gross_amount",
        "discount_rate",
        "tax_rate",
        ledger_net_amount().alias("net_amount"),
        (ledger_net_amount() * F.col("tax_rate")).alias("tax_amount"),
        "is_returned",
    )


def build_order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order-level fact table from headers and line totals (zero if no lines exist)."""
    orders = _resolve_order_keys(spark, source_dir)
    fact = orders.join(
        aggregate_order_totals(read_ledger_lines(spark, source_dir)), "order_id", "left"
    )
    return fact.fillna(0, ["line_count", "quantity", "net_amount"])


JOBS = (
    build_date_dimension,
    build_customer_dimension,
    build_supplier_dimension,
    build_part_dimension,
    build_sales_fact,
    build_order_fact,
)
