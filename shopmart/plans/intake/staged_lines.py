"""Standardize, deduplicate and validate staged order lines that arrive as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.text import (
    parse_integer,
    parse_price,
    parse_time,
    strip_padding,
)
from shopmart.operators.dimensions import UNKNOWN_KEY
from shopmart.operators.joins import aggregate_for_skew_join
from shopmart.operators.quality import deduplicate, standardize, validate
from shopmart.operators.skew import join_lookup
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.feeds import LINE_FIELDS
from shopmart.sources.warehouse import Warehouse

PARSERS = {
    "order_no": F.upper,
    "sku": F.upper,
    "quantity": parse_integer,
    "price": parse_price,
    "ordered_at": parse_time,
    "account_no": F.upper,
}


def check_lines(staged: DataFrame, shop: Shop) -> DataFrame:
    """Parse each line's six string fields, look up its dimension keys and apply quality rules.

    Adds ``original`` (the raw fields), ``product_key``, ``customer_key`` (-1 if unknown),
    ``failed_rules`` and ``accepted``.
    """
    lines = typed = standardize(
        staged.withColumn("original", F.struct(*LINE_FIELDS)), PARSERS
    )
    for natural_key, entity in (("sku", "product"), ("account_no", "customer")):
        dimension = shop.table(f"shop_{entity}s")
        key_lookup = aggregate_for_skew_join(
            dimension, [natural_key], F.min(f"{entity}_id").alias(f"{entity}_key")
        )
        lines = join_lookup(
            lines,
            key_lookup,
            natural_key,
            "*",
            keys_like=typed,
            row_count=dimension.count(),
        )
    rules = {
        "order_present": F.col("order_no").isNotNull(),
        "product_known": F.col("product_key").isNotNull(),
        "quantity_positive": F.col("quantity") > 0,
        "price_valid": F.col("price").isNotNull()
        & ~F.col("original.price").contains("-"),
        "time_valid": F.col("ordered_at").isNotNull(),
        "customer_known": F.col("account_no").isNull()
        | F.col("customer_key").isNotNull(),
    }
    return validate(lines, rules).fillna(UNKNOWN_KEY, ["customer_key"])


def standardize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse manually entered order lines into typed columns.

    Codes are trimmed and upper-cased. Numbers and timestamps in unsupported formats become null
    rather than being inferred, and are counted in ``unparsed_fields``.
    """
    staged = Shop(spark, source_dir).table("dirty_lines")
    return standardize(staged.select("record_id", *LINE_FIELDS), PARSERS)


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the latest received version of each line, with its occurrence count in ``copies``.

    The deduplication key is the normalized order number and SKU. Lines missing either cannot be
    identified as duplicates and are always kept.
    """
    staged = Shop(spark, source_dir).table("dirty_lines")
    dedup_keys = ["order_no", "sku"]
    has_null_key = F.col("order_no").isNull() | F.col("sku").isNull()
    lines = staged.select(
        "record_id",
        *[F.upper(strip_padding(name)).alias(name) for name in dedup_keys],
        "received_at",
        "quantity",
        "price",
    ).withColumn("own_key", F.when(has_null_key, F.col("record_id")))
    latest = deduplicate(
        lines, [*dedup_keys, "own_key"], ["received_at", "record_id"], count_as="copies"
    )
    return latest.drop("own_key")


def validate_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate manually entered lines against the quality rules and quarantine failures.

    Valid lines go to ``accepted_lines`` with typed columns and dimension keys. Invalid lines go
    to ``quarantined_lines`` with their raw values and the names of all failed rules.
    Returns the validation result for every line.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    validated = check_lines(shop.table("dirty_lines"), shop)
    original_if_rejected = F.when(~F.col("accepted"), F.col("original"))
    validated = materialize(validated.withColumn("original", original_if_rejected))
    accepted = validated.where("accepted").select(
        "record_id", "received_at", *LINE_FIELDS, "product_key", "customer_key"
    )
    quarantined = validated.where(~F.col("accepted")).select(
        "record_id", "received_at", "original.*", "failed_rules"
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace("accepted_lines", accepted),
        lambda: warehouse.replace("quarantined_lines", quarantined),
    )
    warehouse.publish()
    return validated.select("record_id", "failed_rules", "accepted")


JOBS = (standardize_lines, deduplicate_lines, validate_lines)
