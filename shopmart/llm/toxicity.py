"""Toxicity scoring with calibrated gradient-boosted trees over dense features.

In addition to fixed word lists, the features use a lexicon learned from the labelled texts, which
lets the model generalize to other languages. To prevent target leakage, training features are
computed out-of-fold: examples are split into folds, with near-duplicates in the same fold, and each
fold's features use a lexicon learned from the other folds.
"""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.arrays import to_lists
from shopmart.llm.boosting import CalibratedTrees, TreeEnsemble
from shopmart.llm.buckets import TEXT_PER_SLICE
from shopmart.llm.corpus import bounded_sample, get_texts_by_id
from shopmart.llm.model_files import load_arrays, save_arrays
from shopmart.llm.tasks import map_slices, replace_column
from shopmart.llm.toxicity_features import TokenizedTexts
from shopmart.llm.words import mix64
from shopmart.operators.joins import broadcast_if_small
from shopmart.scratch import materialize

NUM_FOLDS = 5
# Minimum number of distinct toxic texts, and minimum toxic-to-clean ratio, for a term to be toxic.
_FEWEST_TEXTS, _TOXIC_PER_CLEAN = 2, 3
_MAX_TERMS = 50_000
_FILE_NAME = "toxicity"


def _split_folds(examples: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    folds = TokenizedTexts(examples["text"]).families() % NUM_FOLDS
    return ((fold, examples.filter(folds == fold)) for fold in range(NUM_FOLDS))


def _get_first_term_occurrences(
    tokenized: TokenizedTexts, vocabulary: pd.Index | None = None
) -> pd.DataFrame:
    """Return the first occurrence of each term per text, with the preceding word as context."""
    has_prev_word = np.diff(tokenized.rows, prepend=-1) == 0
    prev_hashes = np.where(has_prev_word, np.roll(tokenized.hashes, 1), 0)
    positions, terms = map(np.concatenate, zip(*tokenized.terms()))
    if vocabulary is not None:
        in_vocabulary = vocabulary.get_indexer(terms) >= 0
        positions = positions[in_vocabulary]
        terms = terms[in_vocabulary]
    is_first = ~pd.Index(terms ^ mix64(tokenized.rows[positions])).duplicated()
    positions = positions[is_first]
    terms = terms[is_first]
    cluster_ids = tokenized.families()[tokenized.rows[positions]]
    occurrences = {
        "term": terms,
        "context": prev_hashes[positions],
        "family": cluster_ids,
    }
    return pd.DataFrame({**occurrences, "fold": cluster_ids % NUM_FOLDS}).astype(
        np.int64
    )


def _count_texts_per_fold(
    texts: DataFrame, vocabulary: pd.Index | None = None
) -> DataFrame:
    """Compute each term's document frequency per fold.

    Duplicate texts and passages repeat a term after the same word, so each context counts once.
    """
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def find_occurrences(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            yield pa.RecordBatch.from_pandas(
                _get_first_term_occurrences(
                    TokenizedTexts(batch["text"]), vocabulary_bc.value
                )
            )

    schema = "term bigint, context bigint, family bigint, fold bigint"
    occurrences = map_slices(texts.select("text"), "text", find_occurrences, schema)
    contexts = occurrences.groupBy("term", "context").agg(
        F.min_by("fold", "family").alias("fold")
    )
    fold_counts = [
        F.count_if(F.col("fold") == fold).alias(f"fold_{fold}")
        for fold in range(NUM_FOLDS)
    ]
    return contexts.groupBy("term").agg(*fold_counts, F.count("*").alias("texts"))


def _learn_lexicons(examples: DataFrame) -> list[pd.Series]:
    """Learn lexicons of toxic term counts: one with each fold held out, then one from all folds."""
    toxic_terms = _count_texts_per_fold(examples.where("toxic")).where(
        F.col("texts") >= _FEWEST_TEXTS
    )
    top_terms = toxic_terms.orderBy(F.desc("texts"), "term").limit(_MAX_TERMS)
    toxic_counts = top_terms.toArrow().to_pandas().set_index("term")
    terms = pd.Index(toxic_counts.index.to_numpy().view(np.uint64))
    clean_terms = (
        _count_texts_per_fold(examples.where(~F.col("toxic")), terms)
        .toArrow()
        .to_pandas()
    )
    clean_counts = clean_terms.set_index("term").reindex(
        toxic_counts.index, fill_value=0
    )
    lexicons = []
    for held_out_fold in range(NUM_FOLDS + 1):
        train_cols = [
            f"fold_{fold}" for fold in range(NUM_FOLDS) if fold != held_out_fold
        ]
        n_toxic, n_clean = (
            counts[train_cols].to_numpy().sum(axis=1)
            for counts in (toxic_counts, clean_counts)
        )
        lexicons.append(
            pd.Series(n_toxic, terms)[
                n_toxic >= (_TOXIC_PER_CLEAN * n_clean).clip(_FEWEST_TEXTS)
            ]
        )
    return lexicons


def _build_training_data(
    examples: DataFrame, lexicons: list[pd.Series]
) -> list[np.ndarray]:
    """Return the features, label and fold of each example, ordered by ``doc_id``."""
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(lexicons)

    def extract_features(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in (
            split for examples in slices for split in _split_folds(examples)
        ):
            matrix = (
                TokenizedTexts(batch["text"])
                .features(lexicons_bc.value[fold])
                .to_numpy()
            )
            features = to_lists(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
            columns = [
                batch["doc_id"],
                features,
                batch["toxic"],
                np.full(len(batch), fold),
            ]
            yield pa.record_batch(columns, ["doc_id", "features", "toxic", "fold"])

    schema = "doc_id bigint, features array<double>, toxic boolean, fold bigint"
    table = map_slices(
        examples, "text", extract_features, schema, TEXT_PER_SLICE
    ).toArrow()
    table = table.sort_by("doc_id")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return [features, table["toxic"].to_numpy().astype(float), table["fold"].to_numpy()]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and calibrated trees. Both are ``None`` if there was no training data."""

    lexicon: pd.Series | None = None
    trees: CalibratedTrees | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Train on a sample of at most ``max_examples`` labelled texts.

        ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, a
        text with multiple labels is toxic if any is positive, and rows are deduplicated by id.
        """
        is_toxic = F.bool_or(F.col("toxic").cast("int") != 0).alias("toxic")
        labels = labels.groupBy("doc_id").agg(is_toxic).dropna()
        labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "semi"))
        if not (n_labels := labels.count()):
            return cls()
        sampled_labels = materialize(
            bounded_sample(labels, "doc_id", max_examples, n_labels)
        )
        sampled_labels = broadcast_if_small(sampled_labels, min(n_labels, max_examples))
        examples = materialize(
            get_texts_by_id(docs).join(sampled_labels, "doc_id").hint("rebalance")
        )
        lexicons = _learn_lexicons(examples)
        return cls(
            lexicons[-1], CalibratedTrees.fit(*_build_training_data(examples, lexicons))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so that it can be used to score unlabelled corpora."""
        arrays = {}
        if self.trees is not None:
            arrays = asdict(self.trees.trees)
            arrays |= {
                "terms": self.lexicon.index.to_numpy(),
                "texts": self.lexicon.to_numpy(),
            }
            arrays |= {"margins": self.trees.margins, "chances": self.trees.chances}
        save_arrays(spark, folder, _FILE_NAME, arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model from ``folder``."""
        if not (arrays := load_arrays(spark, folder, _FILE_NAME)):
            return cls()
        lexicon = pd.Series(arrays.pop("texts"), arrays.pop("terms"))
        calibration = arrays.pop("margins"), arrays.pop("chances")
        return cls(
            lexicon,
            CalibratedTrees(
                TreeEnsemble(float(arrays.pop("base")), **arrays), *calibration
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score``, the probability that the text is toxic.

        Each text is scored independently and in full; null texts are treated as empty. Returns one
        row per input row, passing through all other columns except an existing ``score``. A model
        fitted without labels scores every text 0.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return replace_column(
            docs, "text", lambda texts: [model_bc.value(texts)], "score double"
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text."""
        if self.trees is None:
            return np.zeros(len(texts))
        return self.trees.predict(
            TokenizedTexts(texts).features(self.lexicon).to_numpy()
        )
