"""Pipeline that turns raw documents into packed training sequences.

Runs toxicity filtering, exact deduplication, near-duplicate removal, substring deduplication and
sequence packing, in that order. Each stage reads the previous stage's output and is checkpointed
to a table, so that executor loss or an interrupted run does not recompute earlier stages.

All stages except the last preserve their input columns, regardless of name. Null text is treated
as empty, and nulls in other columns pass through. Rows with a null ``doc_id`` are dropped, the
rest are deduplicated by ``doc_id``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.corpus import columns_except, deduplicate_by_id, read_corpus
from shopmart.llm.exact_dedup import find_exact_duplicates
from shopmart.llm.jaccard_join import JaccardJoin
from shopmart.llm.queries import TOXICITY_THRESHOLD, pack_documents
from shopmart.llm.substring_dedup import remove_duplicate_substrings
from shopmart.llm.toxicity import ToxicityModel
from shopmart.operators.joins import materialize_lookup
from shopmart.sources.files import fingerprint
from shopmart.sources.tables import extract_path
from shopmart.sources.warehouse import Warehouse


def _exclude_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    filtered_docs = docs.join(
        materialize_lookup(rejected_docs.select("doc_id")), "doc_id", "anti"
    )
    return filtered_docs.select(columns_except(docs, []))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``, if there are any labels."""
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    model = ToxicityModel.fit(texts, read_corpus(spark, sf_dir, "labels"))
    return _exclude_rejected(
        docs, model.score(texts).where(F.col("score") >= TOXICITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ``doc_id``."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, find_exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Texts with no words are kept."""
    docs = deduplicate_by_id(docs)
    components = JaccardJoin(docs).components()
    return _exclude_rejected(
        docs, components.where(F.col("doc_id") != F.col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, update ``n_chars`` and drop fully removed documents."""
    passthrough = F.struct(*columns_except(docs, ["text"])).alias("others")
    deduplicated = remove_duplicate_substrings(
        docs.select("doc_id", "text", passthrough)
    )
    is_modified = F.col("n_removed") > 0
    remaining_docs = deduplicated.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return remaining_docs.select(
        [column.alias(name) for name, column in columns.items()]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a training sequence."""
    return pack_documents(deduplicate_by_id(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir`` and return the final stage's output.

    Each output is published to ``warehouse_dir`` under its stage name, so ``substring_dedup``
    holds the cleaned texts. A rerun resumes after the last published stage unless the documents
    or labels have changed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(
        spark, [extract_path(sf_dir, name) for name in ("documents", "labels")]
    )
    can_resume = warehouse.progress.get("corpus_stamp") == input_fingerprint
    completed_stages = warehouse.progress["corpus_stages"] if can_resume else 0
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        if stage_number > completed_stages:
            warehouse.replace(name, stage(spark, docs, sf_dir))
            warehouse.publish(
                corpus_stamp=input_fingerprint, corpus_stages=stage_number
            )
        docs = warehouse.read(name)
    return docs
