"""Exact duplicate detection by progressive refinement, using only Spark built-in functions.

Texts are grouped by length, then by prefix hash. Only groups that still have multiple members are
normalised and hashed in full, so the comparison never shuffles the text itself.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName
from shopmart.llm.corpus import get_texts_by_id
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize

# Maximum number of 64-bit words in the broadcast bitmap of candidate groups.
BITMAP_WORDS = 1 << 20


def _fold_case(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 digest of the text after ASCII lowercasing."""
    return F.sha2(_fold_case(text), 256)


def _find_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return the ``prefix_hash`` values shared by multiple texts of the same length."""
    lengths = materialize(
        keys.groupBy("length").count().where(F.col("count") > 1).select("length")
    )
    length_matches = join_lookup(keys, lengths, "length", salt_by="doc_id", how="semi")
    groups = length_matches.groupBy("length", "prefix_hash").count()
    return groups.where(F.col("count") > 1).select("prefix_hash")


def _compute_candidate_digests(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``digest``, or null if the text is known to be unique.

    A bitmap is used because joining the groups directly would shuffle all text once they are too
    many to broadcast. False positives only cause extra hashing and do not affect the result.
    """
    word_idx = F.pmod(F.shiftright("prefix_hash", 6), BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(prefix_hash & 63))")
    bitmap = groups.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = texts.withColumn("word", word_idx).join(
        F.broadcast(bitmap), "word", "left"
    )
    digest = F.when(
        F.col("bits").bitwiseAND(bit_mask) != 0, F.unhex(text_digest("text"))
    )
    return joined.select("doc_id", digest.alias("digest"))


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 128) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns each ``doc_id`` with ``keep_id`` (the maximum id in its group), ``group_size`` and a
    ``kept`` flag. Null and empty texts form one group. Rows with a null id are dropped, duplicate
    ids count once, and other columns are ignored. ``prefix_chars`` only affects how many texts
    are hashed in full.
    """
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, _fold_case(F.substring("text", 1, prefix_chars)))
    texts = get_texts_by_id(docs).withColumns(
        {"length": length, "prefix_hash": prefix_hash}
    )
    candidate_groups = _find_candidate_groups(materialize(texts.drop("text")))
    digests = materialize(_compute_candidate_digests(texts, candidate_groups))

    hashed = digests.where(F.col("digest").isNotNull())
    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("last"), F.count("*").alias("size")
    )
    dup_groups = materialize(groups.where(F.col("size") > 1))
    keep_id = F.coalesce("last", "doc_id")
    return join_lookup(digests, dup_groups, "digest", salt_by="doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )
