"""Corpus table schemas and shared helpers for deduplication, sampling and column selection."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators.joins import broadcast_if_small
from shopmart.scratch import materialize
from shopmart.sources.tables import extract_path, read_source

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return read_source(spark, extract_path(source_dir, name), "parquet", SCHEMAS[name])


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"`{name}`") for name in escaped_names]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key.

    Among duplicates, keep the row with the greatest ``content`` when cast to a string, using the
    other columns as tie-breakers. Only the keys and the rows with duplicate keys are shuffled.
    """
    valid_df = df.withColumn(key, F.col(key).cast("long")).where(F.col(key).isNotNull())
    dup_keys = valid_df.groupBy(key).count().where(F.col("count") > 1).select(key)
    if not (dup_key_count := dup_keys.count()):
        return valid_df
    dup_keys = broadcast_if_small(materialize(dup_keys), dup_key_count)
    sort_key = F.struct(F.col(content).cast("string"), F.struct("*").cast("string"))
    dup_groups = valid_df.join(dup_keys, key, "semi").groupBy(key)
    deduped = dup_groups.agg(F.max_by(F.struct("*"), sort_key).alias("row")).select(
        "row.*"
    )
    return (
        valid_df.join(dup_keys, key, "anti")
        .unionByName(deduped)
        .select(columns_except(df, []))
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by id and with no nulls."""
    return deduplicate_by_id(docs.select("doc_id", text_or_empty()))


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from byte lengths, accurately enough for task sizing."""
    bytes_per_word = 6
    word_count = F.sum(F.octet_length(text_or_empty()) / bytes_per_word + 1)
    return int(docs.agg(F.zeroifnull(word_count)).first()[0])


def bounded_sample(df: DataFrame, key: str, size: int, row_count: int) -> DataFrame:
    """Sample at most ``size`` of about ``row_count`` rows, independently of partitioning."""
    sample_hash = F.xxhash64(key, F.lit("sample"))
    # Pre-filter so that each task does not send ``size`` rows to the final task.
    fraction = (1.5 * size + 20) / max(row_count, 1)
    prefiltered = df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
    return prefiltered.orderBy(sample_hash).limit(size)
