"""Tests for each query on the sample corpus against reference SQL, tokenizer libraries or labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shopmart.jobs import get_reference_sql
from shopmart.llm import queries
from tests.comparing import assert_rows
from tests.llm.brute_force import build_tiktoken_encoding, read_ranks


@pytest.fixture(scope="module")
def texts(small_sample) -> dict[int, str]:
    docs_pdf = pd.read_parquet(f"{small_sample}/documents.parquet").sort_values(
        "doc_id"
    )
    return dict(zip(docs_pdf["doc_id"], docs_pdf["text"].fillna("")))


@pytest.fixture(scope="module")
def bpe_ids(texts, tokenizers_dir) -> dict[int, list[int]]:
    reference_tokenizer = build_tiktoken_encoding(
        read_ranks(tokenizers_dir / queries.RANKS_FILE)
    )
    return {
        doc_id: reference_tokenizer.encode_ordinary(text)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.substring_dedup, queries.jaccard_components]
)
def test_deduplication_matches_reference_sql(spark, medium_sample, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_sample}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(query))
        result_df = query(spark, medium_sample)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_main_text_matches_article_content(spark, medium_sample):
    expected = []
    for page in pd.read_parquet(f"{medium_sample}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(
        queries.main_text(spark, medium_sample).drop("n_blocks", "n_kept"), expected
    )


def test_bpe_round_trip_matches_tiktoken(spark, small_sample, texts, bpe_ids):
    def compute_sha256(content) -> str:
        return hashlib.sha256(content).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(np.array(ids, "<u4")),
            compute_sha256(texts[doc_id].encode()),
        )
        for doc_id, ids in bpe_ids.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, small_sample), expected)


def test_sequence_packing_preserves_token_counts(spark, small_sample, bpe_ids):
    tokens_per_doc = Counter()
    tokens_per_bin = Counter()
    for row in queries.sequence_packing(spark, small_sample).collect():
        tokens_per_doc[row.doc_id] += row.n_tokens
        tokens_per_bin[row.bin_id] += row.n_tokens
    assert tokens_per_doc == {doc_id: len(ids) + 1 for doc_id, ids in bpe_ids.items()}
    assert max(
        tokens_per_bin.values()
    ) <= 2048 and tokens_per_bin.total() > 0.97 * 2048 * len(tokens_per_bin)


def test_token_files_match_reference_tokenizer(
    spark, small_sample, texts, tokenizers_dir
):
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizers_dir / queries.WORD_TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(queries.token_files(spark, small_sample), expected)


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, samples):
    embeddings_pdf = pd.read_parquet(samples / "sf0.1" / "embeddings.parquet")
    ids = embeddings_pdf["vec_id"].to_numpy()
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    true_neighbours = ids[np.argsort(-vectors[ids % 50 == 0] @ vectors.T)[:, 1:6]]
    expected_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(ids[ids % 50 == 0], true_neighbours)
        for vec_id in row
    }
    rows = queries.nearest_neighbours(spark, str(samples / "sf0.1")).collect()
    assert len(rows) == len(expected_pairs)
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & expected_pairs
    ) >= 0.9 * len(expected_pairs)


def test_toxicity_precision_and_recall_on_holdout_set(spark, samples):
    scores_pdf = queries.toxicity_scores(spark, str(samples / "sf0.1")).toPandas()
    holdout_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf["doc_id"]
    ]
    assert (
        scores_pdf["held_out"].tolist() == holdout_mask
        and scores_pdf["score"].between(0, 1).all()
    )
    holdout_pdf = scores_pdf[holdout_mask].merge(
        pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    )
    assert holdout_pdf.query("toxic == 1")["predicted"].mean() > 0.9
    assert holdout_pdf.query("predicted == 1")["toxic"].mean() > 0.95
