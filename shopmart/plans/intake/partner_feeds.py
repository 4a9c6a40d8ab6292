"""Read and load partner order feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import month_of
from shopmart.functions.money import total
from shopmart.operators.dimensions import UNKNOWN_KEY
from shopmart.operators.joins import materialize_lookup
from shopmart.operators.olap import drill_across
from shopmart.operators.skew import join_lookup
from shopmart.plans.intake.staged_lines import check_lines
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize, new_scratch_path
from shopmart.sources import feeds
from shopmart.sources.tables import CORRUPT_RECORD
from shopmart.sources.warehouse import Partition, Warehouse, collect_partition_values

LINES = "partner_lines"
DUPLICATES = "partner_duplicates"
REJECTS = "partner_rejects"
FILES = "partner_files"


def _read_feed(shop: Shop, file_format: str, feed_dir: str | None) -> DataFrame:
    """Read raw records from ``feed_dir``, or land the staged records as files and read those."""
    if feed_dir:
        return feeds.read_raw_records(shop.spark, feed_dir)
    landing_dir = new_scratch_path(shop.spark, "landing")
    staged = shop.table("feed_records").where(F.col("file_format") == file_format)
    feeds.land_records(staged, landing_dir)
    return feeds.read_landed_records(shop.spark, landing_dir)


def read_csv_feed(
    spark: SparkSession, source_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Parse partner CSV files into six string columns, preserving malformed records.

    Reads the files in ``feed_dir`` if one is given, and the staged records otherwise.
    """
    return feeds.parse_csv_lines(
        _read_feed(Shop(spark, source_dir), "csv", feed_dir)
    ).drop("raw_text")


def read_json_orders(
    spark: SparkSession, source_dir: str, feed_dir: str | None = None
) -> DataFrame:
    """Flatten nested partner JSON orders into typed order lines, preserving malformed records.

    Reads the files in ``feed_dir`` if one is given, and the staged records otherwise.
    """
    return feeds.parse_json_orders(
        _read_feed(Shop(spark, source_dir), "json", feed_dir)
    )


def _validate_records(records: DataFrame, shop: Shop) -> DataFrame:
    """Parse and validate each distinct CSV record per file, counting occurrences in ``copies``.

    The ``customer_known`` rule is ignored, as partners may reference accounts not yet on record.
    """
    records = records.groupBy("file_name", "raw_text").agg(F.count("*").alias("copies"))
    failed_rules = F.when(
        F.col(CORRUPT_RECORD).isNotNull(), F.array(F.lit("well_formed"))
    ).otherwise(F.array_remove("failed_rules", "customer_known"))
    validated = check_lines(feeds.parse_csv_lines(records), shop).withColumn(
        "failed_rules", failed_rules
    )
    is_accepted = F.size("failed_rules") == 0
    return validated.select(
        "file_name",
        "copies",
        _file_checksum(F.col("copies")),
        *feeds.LINE_FIELDS,
        "product_key",
        "customer_key",
        month_of("ordered_at").alias("order_month"),
        is_accepted.alias("accepted"),
        "failed_rules",
        F.when(~is_accepted, F.col("raw_text")).alias("raw_text"),
    )


def _file_checksum(copies: Column) -> Column:
    """Return a per-record hash term that sums to an order-independent file checksum."""
    return (F.xxhash64("raw_text").cast("decimal(19)") * copies).alias("checksum")


def _filter_to_changed_files(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep records from files that are new or whose checksum changed since the last load."""
    checksums = records.groupBy("file_name").agg(
        F.sum(_file_checksum(F.lit(1))).alias("checksum")
    )
    changed_files = checksums.join(
        warehouse.read(FILES), checksums.columns, "anti"
    ).select("file_name")
    return join_lookup(
        records, materialize(changed_files), "file_name", "raw_text", "semi"
    )


def _delete_previous_file_results(
    file_names: DataFrame, warehouse: Warehouse
) -> set[Partition]:
    """Delete the stats and rejects of redelivered files and return their month partitions."""
    if warehouse.read(FILES).join(file_names, "file_name", "semi").isEmpty():
        return set()
    for table in (FILES, REJECTS):
        warehouse.replace(
            table, warehouse.read(table).join(file_names, "file_name", "anti")
        )
    existing_lines = warehouse.read(LINES).union(warehouse.read(DUPLICATES))
    return collect_partition_values(
        existing_lines.join(file_names, "file_name", "semi"), "order_month"
    )


def load_records(records: DataFrame, shop: Shop, warehouse: Warehouse) -> None:
    """Incrementally load CSV records from new or changed files into the warehouse."""
    is_first_load, affected_months = FILES not in warehouse, set()
    pending_records = (
        records if is_first_load else _filter_to_changed_files(records, warehouse)
    )
    validated = materialize(_validate_records(pending_records, shop))
    dedup_keys = [*feeds.LINE_FIELDS, "order_month"]
    detail_columns = ["file_name", "product_key", "customer_key"]
    accepted_lines = validated.where("accepted").select(*dedup_keys, *detail_columns)
    if not is_first_load:
        if validated.isEmpty():
            return
        file_names = materialize_lookup(validated.select("file_name").distinct())
        affected_months = collect_partition_values(
            accepted_lines, "order_month"
        ) | _delete_previous_file_results(file_names, warehouse)
        for table in (LINES, DUPLICATES):
            accepted_lines = accepted_lines.unionByName(
                warehouse.read(table, affected_months).join(
                    file_names, "file_name", "anti"
                )
            )

    first_occurrence = F.min(F.struct(*detail_columns)).alias("first")
    unique_lines = (
        accepted_lines.groupBy(dedup_keys)
        .agg(first_occurrence)
        .select(*dedup_keys, "first.*")
    )
    is_rejected = ~F.col("accepted")
    rejects = validated.where(is_rejected).select(
        "file_name", "raw_text", "failed_rules", "copies"
    )
    file_stats = validated.groupBy("file_name").agg(
        total("copies").alias("records"),
        total("copies", where=is_rejected).alias("rejected"),
        F.sum("checksum").alias("checksum"),
    )
    for table in (LINES, DUPLICATES):
        warehouse.declare(table, unique_lines.schema, "order_month")
    warehouse.declare(REJECTS, rejects.schema)
    warehouse.declare(FILES, file_stats.schema)
    run_concurrently(
        shop.spark,
        lambda: warehouse.replace_partitions(LINES, unique_lines, affected_months),
        lambda: warehouse.replace_partitions(
            DUPLICATES, accepted_lines.exceptAll(unique_lines), affected_months
        ),
        lambda: warehouse.append(REJECTS, rejects),
        lambda: warehouse.append(FILES, file_stats),
    )
    warehouse.publish()


def load_partner_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load partner CSV files into ``partner_lines`` and return per-file load statistics.

    Invalid records go to ``partner_rejects`` with their raw text and failed rules. Lines are
    deduplicated across files: the first file by name is kept, and other occurrences go to
    ``partner_duplicates``. Reloading is idempotent, and a changed file replaces its earlier rows.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_records(_read_feed(shop, "csv", feed_dir), shop, warehouse)
    line_metrics = warehouse.read(LINES).select(
        "file_name",
        F.lit(1).alias("loaded"),
        (F.col("customer_key") == UNKNOWN_KEY).cast("int").alias("unknown_customers"),
        (F.col("quantity") * F.col("price")).alias("gross_sales"),
    )
    return drill_across(
        [warehouse.read(FILES).drop("checksum"), line_metrics], ["file_name"]
    ).select(
        "file_name",
        "records",
        "rejected",
        (F.col("records") - F.col("rejected") - F.col("loaded")).alias("duplicates"),
        "loaded",
        "unknown_customers",
        F.col("gross_sales").cast("double"),
    )


JOBS = (read_csv_feed, read_json_orders, load_partner_feed)
