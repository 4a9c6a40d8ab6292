"""Queries that run each operator on a full source table with its default settings.

Large outputs such as texts and token ids are returned as digests, which is enough to compare runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.bpe import BytePairCodec
from shopmart.llm.corpus import read_corpus, get_texts_by_id, text_or_empty
from shopmart.llm.exact_dedup import find_exact_duplicates, text_digest
from shopmart.llm.jaccard_join import JaccardJoin
from shopmart.llm.main_text import BlockLabeller
from shopmart.llm.neighbours import VectorIndex
from shopmart.llm.packing import pack_sequences
from shopmart.llm.substring_dedup import remove_duplicate_substrings
from shopmart.llm.token_files import read_token_files, write_token_files
from shopmart.llm.toxicity import ToxicityModel
from shopmart.llm.word_encoder import WordEncoder
from shopmart.scratch import new_scratch_path
from shopmart.sources.files import read_small_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.5


def _tokenizer_path(tokenizer_dir: str | None, file_name: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{file_name}"


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = read_corpus(spark, source_dir, "pages")
    extracted = BlockLabeller.fit(pages).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, _tokenizer_path(tokenizer_dir, RANKS_FILE))
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    encoded = codec.encode(docs, packed=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = codec.decode(encoded)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to its canonical copy and their shared text digest."""
    docs = read_corpus(spark, source_dir, "documents")
    digests = get_texts_by_id(docs).select(
        "doc_id", text_digest("text").alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate passages, returning word counts and a digest of each remaining text."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return remove_duplicate_substrings(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, source_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.where(F.col("vec_id") % 50 == 0), k=5)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by BPE token count plus an EOS token, keeping exact duplicates apart."""
    codec = BytePairCodec(docs.sparkSession, _tokenizer_path(tokenizer_dir, RANKS_FILE))
    cluster = F.xxhash64(text_or_empty()).alias("cluster")
    token_counts = codec.count(docs.select("doc_id", "source", cluster, "text"))
    return pack_sequences(token_counts.withColumn("n_tokens", F.col("n_tokens") + 1))


def sequence_packing(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    return pack_documents(read_corpus(spark, source_dir, "documents"), tokenizer_dir)


def jaccard_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return JaccardJoin(read_corpus(spark, source_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.fit(
        docs, read_corpus(spark, source_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_files(
    spark: SparkSession,
    source_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_json = read_small_file(
        spark, _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    )
    docs = read_corpus(spark, source_dir, "documents")
    write_token_files(docs, output_path, WordEncoder(tokenizer_json), EOS_TOKEN_ID)
    stored = read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
