"""Partner order feeds: landing staged records as files, and reading CSV and JSON files.

A feed directory holds either raw partner files, or one ``file_name=...`` partition directory
per file, as written by :func:`land_records`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.records import (
    parse_csv_fields,
    is_json_container,
    parse_json_object,
)
from shopmart.functions.text import (
    null_if_empty,
    parse_integer,
    parse_price,
    strip_padding,
)
from shopmart.sources.files import Folder
from shopmart.sources.tables import CORRUPT_RECORD, literal_rows

LINE_FIELDS = ("order_no", "sku", "quantity", "price", "ordered_at", "account_no")
ORDER_DOCUMENT_SCHEMA = """
    order_no variant, ordered_at variant, buyer struct<account_no variant>,
    lines array<struct<sku variant, quantity string, price string>>"""

# A staged record may contain newlines, so the delimiter also includes an ASCII record separator.
_LANDED_RECORD_DELIMITER = "\x1e\n"


def land_records(records: DataFrame, feed_dir: str) -> None:
    """Write staged records to a new directory as UTF-8 text, partitioned by file name.

    A large file is split into part files, so no single task has to write all of it. Each part
    preserves the order in which its records were staged.
    """
    encoded = records.withColumn("file_name", F.url_encode("file_name"))
    ordered = encoded.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "record_id"
    )
    writer = ordered.select("file_name", "raw_text").write.partitionBy("file_name")
    writer.text(feed_dir, lineSep=_LANDED_RECORD_DELIMITER)


def read_landed_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the non-empty records written by :func:`land_records` as ``(file_name, raw_text)``."""
    if not Folder(spark, feed_dir).children(""):
        return literal_rows(spark, [], "file_name string, raw_text string")
    reader = spark.read.schema("raw_text string, file_name string")
    records = reader.text(feed_dir, lineSep=_LANDED_RECORD_DELIMITER).where(
        F.col("raw_text") != ""
    )
    file_name = F.url_decode(F.coalesce("file_name", F.lit("")))
    return records.select(file_name.alias("file_name"), "raw_text")


def read_raw_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the non-empty lines of raw partner files as ``(file_name, raw_text)``."""
    records = (
        spark.read.schema("raw_text string")
        .text(feed_dir)
        .where(F.col("raw_text") != "")
    )
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return records.select(file_name.alias("file_name"), "raw_text")


def parse_csv_lines(records: DataFrame) -> DataFrame:
    """Parse each record into six string columns, or set ``corrupt_record`` if it is malformed."""
    fields = F.col("_fields")
    columns = {name: null_if_empty(fields[i]) for i, name in enumerate(LINE_FIELDS)}
    columns[CORRUPT_RECORD] = F.when(fields.isNull(), F.col("raw_text"))
    parsed = records.withColumn(
        "_fields", parse_csv_fields("raw_text", len(LINE_FIELDS))
    )
    return parsed.withColumns(columns).drop("_fields")


def parse_json_orders(records: DataFrame) -> DataFrame:
    """Flatten JSON order documents into typed order lines.

    A document without lines still yields one row, as does a malformed record, whose text is
    kept in ``corrupt_record``. An object or array where a string is expected makes the record
    malformed, while a number there is preserved as written.
    """
    headers = {
        "order_no": F.col("document.order_no"),
        "ordered_at": F.col("document.ordered_at"),
        "account_no": F.col("document.buyer.account_no"),
    }
    string_fields = F.concat(
        F.array(*headers.values()), F.coalesce("document.lines.sku", F.array())
    )
    valid_document = F.when(
        ~F.exists(string_fields, is_json_container), F.col("document")
    )
    parsed = records.withColumn(
        "document", parse_json_object("raw_text", ORDER_DOCUMENT_SCHEMA, number_mark="")
    )
    lines = parsed.withColumn("document", valid_document).select(
        "file_name",
        *[value.cast("string").alias(name) for name, value in headers.items()],
        F.when(F.col("document").isNull(), F.col("raw_text")).alias(CORRUPT_RECORD),
        F.posexplode_outer("document.lines").alias("position", "line"),
    )
    return lines.select(
        "file_name",
        "order_no",
        "ordered_at",
        "account_no",
        (F.col("position") + 1).alias("line_no"),
        F.col("line.sku").cast("string").alias("sku"),
        parse_integer(strip_padding("line.quantity")).alias("quantity"),
        parse_price(strip_padding("line.price")).alias("price"),
        CORRUPT_RECORD,
    )
