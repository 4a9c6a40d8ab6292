"""Tests for the corpus pipeline stages on known cases. All texts, including toxic ones, are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from shopmart.llm.corpus import SCHEMAS
from shopmart.scratch import set_aside
from shopmart.sources.warehouse import Warehouse
from tests.llm.brute_force import generate_words, with_conflicting_columns

CLEAN_DOCS = {n: " ".join(generate_words(n, 120)) for n in range(60)}
TOXIC_DOCS = {
    n: " ".join([*generate_words(n, 50), "stupid moron", *generate_words(-n, 9)])
    for n in range(100, 130)
}
PASSAGE = " ".join(generate_words(3, 60))
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[1].replace("a", "A"),
    201: f"{CLEAN_DOCS[2]} and a little more",
    202: f"Its own start.\n{PASSAGE}\nIts own end.",
    203: " ".join(generate_words(4, 40)),
    204: " ".join(generate_words(204, 30_000)),
    205: "",
    206: None,
}
EXPECTED_DROPPED_IDS = [set(TOXIC_DOCS), {1, 205}, {201}, {203}]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(),
        (5, CLEAN_DOCS[5]),
        (None, "no id"),
    ]
    tables = {
        "documents": [
            (doc_id, text, None, None, len(text or "")) for doc_id, text in rows
        ],
        "labels": [
            (n, None, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS if n % 10
        ],
    }
    for name, table_rows in tables.items():
        df = spark.createDataFrame(table_rows, SCHEMAS[name])
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    raw_df = spark.read.parquet(f"{corpus}/documents.parquet")
    raw_df = with_conflicting_columns(
        raw_df, "score", "kept", "component_id", "n_words", "others", "n_tokens"
    )
    docs_df, remaining_ids = raw_df, set(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS)
    null_or_duplicate_df = raw_df.where("doc_id IS NULL OR doc_id = 5")
    for (name, stage), dropped_ids in zip(STAGES, EXPECTED_DROPPED_IDS):
        docs_df, remaining_ids = (
            set_aside(stage(spark, docs_df.union(null_or_duplicate_df), corpus), name),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == raw_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    expected_texts = (
        CLEAN_DOCS | EDGE_CASE_DOCS | {202: "Its own start.\nIts own end.", 206: ""}
    )
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.n_words) == (
            expected_texts[row.doc_id],
            len(row.text),
            "clutter",
        )
    packed_rows = STAGES[-1][1](
        spark, docs_df.union(null_or_duplicate_df), corpus
    ).collect()
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == sorted(
        remaining_ids
    )
    assert sorted(run(spark, corpus).collect()) == sorted(packed_rows)


def test_resumes_after_interruption_and_restarts_on_new_documents(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise InterruptedError
            return docs_df.where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def append_and_run(*doc_ids: int) -> list[int]:
        for name in ("documents", "labels") if doc_ids else ():
            df = spark.createDataFrame([(n,) for n in doc_ids], "doc_id long")
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        return sorted(
            row.doc_id for row in run(spark, str(tmp_path), warehouse_dir).collect()
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    with pytest.raises(InterruptedError):
        append_and_run(1, 2, 3)
    assert append_and_run() == append_and_run() == [3] and calls == [1, 2, 2]
    assert append_and_run(4) == [3, 4] and calls == [1, 2, 2, 1, 2]
    assert Warehouse(spark, warehouse_dir).read("without_1").count() == 3


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id < 0")
    assert stage(spark, docs_df, corpus).collect() == []
