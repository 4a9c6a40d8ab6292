"""Near-duplicate text matching within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.joins import aggregate_for_skew_join
from shopmart.operators.pairs import (
    CHUNK_SIZE,
    chunk_members,
    explode_pairs,
    generate_group_pairs,
)
from shopmart.scratch import materialize


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return the ``(spelling, other)`` pairs of texts in the same block with edit distance 1.

    Uses a deletion index: each text is indexed unchanged (gap 0) and with each character deleted
    in turn. For an insertion, an unchanged text matches a deletion variant; for a substitution,
    two variants match at the same deletion position.
    """
    text, gap = F.col("text"), F.col("gap")
    variant = F.when(gap == 0, text).otherwise(F.overlay(text, F.lit(""), gap, 1))
    index = spellings.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(text)))
    ).select(F.xxhash64("block", variant).alias("entry"), "spelling", "gap")
    other_gap = F.col("other_gap")
    # Force a sort-merge join: Spark estimates one index row per text and might try to broadcast.
    candidates = (
        index.join(index.toDF("entry", "other", "other_gap").hint("merge"), "entry")
        .where(F.col("spelling") < F.col("other"))
        .where((gap == other_gap) | (gap == 0) | (other_gap == 0))
        .select("spelling", "other")
        .distinct()
    )
    # Index hashes can collide, so verify each candidate against the original texts.
    other_spellings = spellings.withColumnsRenamed(
        {"spelling": "other", "block": "other_block", "text": "other_text"}
    )
    return (
        candidates.join(spellings, "spelling")
        .join(other_spellings, "other")
        .where(F.col("block") == F.col("other_block"))
        .where(F.levenshtein("text", "other_text", 1) == 1)
        .select("spelling", "other", "block")
    )


def find_near_duplicates(
    df: DataFrame, key: str, block: str, text: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find all row pairs within a block whose texts are equal or differ by one code point.

    Returns the keys as ``low`` and ``high``, the blocking key and the edit distance as ``edits``.
    Each distinct spelling is matched once, regardless of how many rows share it. Rows with a
    null key, block or text are ignored.
    """
    records = materialize(
        df.select(key, block, text).toDF("key", "block", "text")
    ).dropna()
    agg_exprs = F.min("key").alias("spelling"), F.count("*").alias("size")
    spelling_counts = materialize(
        aggregate_for_skew_join(records, ["block", "text"], *agg_exprs)
    )
    records_with_spelling = records.join(spelling_counts, ["block", "text"])
    chunks = chunk_members(records_with_spelling, "spelling", "key", "size", chunk_size)
    spellings = spelling_counts.drop("size")

    exact = generate_group_pairs(chunks, "spelling").join(spellings, "spelling")
    fuzzy = explode_pairs(
        _find_single_edit_pairs(spellings)
        .join(chunks.select("spelling", "members"), "spelling")
        .join(chunks.select("spelling", "members").toDF("other", "partners"), "other"),
        "block",
    )
    columns = ["low", "high", F.col("block").alias(block)]
    return exact.select(*columns, F.lit(0).alias("edits")).union(
        fuzzy.select(*columns, F.lit(1))
    )
