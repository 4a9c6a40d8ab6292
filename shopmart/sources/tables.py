"""Table readers and writers. Reads always use an explicit schema, never schema inference."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopmart.operators.partitioning import estimate_partition_count
from shopmart.sources.schemas import SCHEMAS

CORRUPT_RECORD = "corrupt_record"
FILE_FORMATS = ("parquet", "orc", "csv", "json")

# CSV and JSON options that preserve microseconds, whitespace, line breaks and empty strings.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
_TEXT_FORMAT_OPTIONS = {
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT},
    "csv": {
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "header": "true",
        "escape": '"',
        "nullValue": "\\N",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_source(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read Parquet, ORC, CSV or JSON files with an explicit schema.

    CSV and JSON reads add a ``corrupt_record`` column containing the raw text of any record
    that does not match the schema.
    """
    reader = spark.read.format(file_format)
    if file_format in _TEXT_FORMAT_OPTIONS:
        schema = f"{schema}, {CORRUPT_RECORD} string"
        reader = reader.options(columnNameOfCorruptRecord=CORRUPT_RECORD)
    return (
        reader.options(**_TEXT_FORMAT_OPTIONS.get(file_format, {}))
        .schema(schema)
        .load(path)
    )


def extract_path(source_dir: str, name: str) -> str:
    """Return the path of a raw extract, which may be a Parquet file or a directory."""
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the raw extract ``name`` with its declared schema."""
    return read_source(spark, extract_path(source_dir, name), "parquet", SCHEMAS[name])


def with_row_no(df: DataFrame) -> DataFrame:
    """Add ``row_no``, each row's index within its Parquet file."""
    return df.withColumn("row_no", F.col("_metadata.row_index"))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small literal DataFrame, avoiding the Python workers ``createDataFrame`` starts."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.sql("SELECT 1").select(
        F.inline(F.array(*structs).cast(ArrayType(schema)))
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    row_count: int | None = None,
) -> None:
    """Write a table to ``path``, which must not already exist.

    Partitioned writes are rebalanced, so small partitions get one file and large ones are split
    across tasks. A large ``row_count`` switches to range partitioning to bound the sort per task.
    """
    if partition_by and (
        num_partitions := estimate_partition_count(df.sparkSession, row_count)
    ):
        df = df.repartitionByRange(
            num_partitions, *partition_by, df.columns[0], F.xxhash64(*df.columns)
        )
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(file_format).options(
        **_TEXT_FORMAT_OPTIONS.get(file_format, {})
    )
    writer.partitionBy(*partition_by).save(path)
