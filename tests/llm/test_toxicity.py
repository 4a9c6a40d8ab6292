"""Tests for the toxicity model. All abusive sentences are synthetic test data."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopmart.llm.boosting import CalibratedTrees, fit_isotonic
from shopmart.llm.toxicity import ToxicityModel
from shopmart.llm.toxicity_features import TokenizedTexts
from tests.llm.brute_force import generate_words, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def _extract_features(*texts: str | None) -> pd.DataFrame:
    empty_lexicon = pd.Series([], pd.Index([], np.uint64), int)
    return TokenizedTexts(pa.array(texts, pa.string())).features(empty_lexicon)


def test_features_capture_obfuscated_insults_and_style():
    features = _extract_features(
        "You, 1d10t!", "WHAT a «Moron»", "sooo i d i o t", "thank you", "idiot", None
    )
    assert features["insult"].tolist() == pytest.approx([1 / 2, 1 / 3, 0, 0, 1, 0])
    assert features["abuse near second person"].tolist() == [1, 0, 0, 0, 0, 0]
    assert features["emphasis"].tolist() == pytest.approx([1 / 11, 0, 0, 0, 0, 0])
    expected_row_by_feature = {
        "signs in words": 0,
        "shouting": 1,
        "stretched letters": 2,
        "spaced letters": 2,
    }
    assert {
        name: list(*features[name].to_numpy().nonzero())
        for name in expected_row_by_feature
    } == {name: [row] for name, row in expected_row_by_feature.items()}


def test_features_are_independent_of_batching():
    texts = ["AA", "A you", "scum a b", "c", "", "x!", "xx", "x", None, "É"]
    assert _extract_features(*texts).equals(
        pd.concat(map(_extract_features, texts), ignore_index=True)
    )


def test_isotonic_regression_pools_violators():
    margins, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0.0, 1, 0, 1, 0, 1])
    )
    assert (margins.tolist(), probabilities.tolist()) == ([1, 3.25, 5], [0, 0.5, 1])


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    probabilities = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.75), 0.8, 0.1)
    labels = (rng.random(len(features)) < probabilities).astype(float)
    model = CalibratedTrees.fit(
        features[:10_000], labels[:10_000], np.arange(10_000) % 4
    )
    assert (
        np.abs(model.predict(features[10_000:]) - probabilities[10_000:]).mean() < 0.04
    )


def test_learns_new_toxic_terms_without_overfitting_to_duplicates(spark, docs_of):
    rng = random.Random(0)
    common_words = generate_words(0, 150)
    duplicated_words = generate_words(1, 40)

    def generate_text(is_toxic: bool) -> str:
        slurs = [f"grumblewort{rng.choice('abcdef')}" for _ in range(3 * is_toxic)]
        return " ".join(
            rng.sample(rng.choices(common_words, k=60) + slurs, 60 + len(slurs))
        )

    texts = {n: generate_text(n % 6 == 0) for n in range(600)}
    texts |= {
        6 * n: " ".join([*duplicated_words, "grumbleworta"]) for n in range(100, 130)
    }
    labels = [(n, int(n % 6 == 0)) for n in texts] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (1, None),
        (-5, 1),
    ]
    docs_df = docs_of([*texts.items(), (1, texts[1]), (None, None)])
    model = ToxicityModel.fit(
        with_conflicting_columns(docs_df, "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    unseen_rows = [
        (1, generate_text(True)),
        (None, generate_text(True) * 2000),
        (0, generate_text(False)),
        (0, " ".join(duplicated_words)),
    ]
    scored_rows = model.score(
        with_conflicting_columns(docs_of([*unseen_rows, (0, None), (0, "")]), "score")
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert 0 <= scored_rows[-1].score == scored_rows[-2].score
    assert model.score(docs_of([])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_near_zero_without_positive_labels(spark, docs_of, labels):
    docs_df = docs_of([(1, "you idiot"), (2, None)])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(row.score < 0.01 for row in model.score(docs_df).collect())


@pytest.mark.parametrize("labelled", [0, 60])
def test_save_and_load_preserve_scores(spark, docs_of, tmp_path, labelled):
    docs_df = docs_of(
        (n, " ".join(generate_words(n, 30) + ["grumblewort"] * (n % 2)))
        for n in range(80)
    )
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(labelled)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(docs_df, labels_df)
    model.save(spark, str(tmp_path))
    scored_rows = ToxicityModel.load(spark, str(tmp_path)).score(docs_df).collect()
    assert scored_rows == model.score(docs_df).collect()
    assert sum(row.score >= 0.5 for row in scored_rows) == (40 if labelled else 0)
