"""Export orders to files for downstream systems and verify them with checksums."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.money import total
from shopmart.operators.quality import row_checksum
from shopmart.plans.shop import Shop
from shopmart.scratch import new_scratch_path
from shopmart.sources.tables import read_source, write_table


def _compute_control_totals(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    return orders.groupBy("order_year").agg(
        F.count("*").alias("order_count"),
        total("header_total").cast("double").alias("total_charged"),
        F.sum(row_checksum(columns).cast("decimal(20,0)")).alias("checksum"),
    )


def _export_and_audit(
    orders: DataFrame, export_dir: str, file_format: str
) -> DataFrame:
    path = f"{export_dir}/{file_format}"
    write_table(orders, path, ["order_year"], file_format)
    exported = read_source(
        orders.sparkSession, path, file_format, orders.schema.toDDL()
    )
    return _compute_control_totals(exported, orders.columns).withColumn(
        "file_format", F.lit(file_format)
    )


def export_orders(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    file_formats: Sequence[str] = ("csv", "json", "orc"),
) -> DataFrame:
    """Export orders in each format, partitioned by year, and return the files' control totals.

    ``verified`` indicates whether the checksum over all exported rows and columns matches the
    source checksum. The per-format subdirectories of ``export_dir`` must not already exist.
    """
    orders = Shop(spark, source_dir).orders().drop("order_date", "order_month")
    export = partial(
        _export_and_audit, orders, export_dir or new_scratch_path(spark, "export")
    )
    totals_per_format = run_concurrently(
        spark, *[partial(export, fmt) for fmt in file_formats]
    )
    expected = _compute_control_totals(orders, orders.columns).select(
        F.explode(F.lit(list(file_formats))).alias("file_format"),
        "order_year",
        F.col("checksum").alias("source_checksum"),
    )
    actual = reduce(DataFrame.union, totals_per_format)
    comparison = expected.join(actual, ["file_format", "order_year"], "full")
    checksums_match = F.col("checksum").eqNullSafe(F.col("source_checksum"))
    return comparison.withColumn("verified", checksums_match).drop(
        "checksum", "source_checksum"
    )


JOBS = (export_orders,)
