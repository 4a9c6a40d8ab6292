"""Tests for splitting HTML pages into text blocks and labelling them, using synthetic pages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmart.llm.corpus import read_corpus
from shopmart.llm.html_blocks import split_page
from shopmart.llm.html_features import (
    NUM_FEATURES,
    extract_block_features,
    infer_labels_from_markup,
)
from shopmart.llm.html_layouts import generate_synthetic_page
from shopmart.llm.lstm import BiLstm
from shopmart.llm.main_text import BlockLabeller
from tests.llm.brute_force import generate_words, with_conflicting_columns

FIRST, SECOND, ASIDE = (
    " ".join(generate_words(seed, size)) for seed, size in enumerate([70, 50, 25])
)
ARTICLE_HTML = f"<h1>Fish &amp; chips</h1><p>{FIRST}<h2>More</h2><p>See <a href=x>th</a>is.<p>{SECOND}</p>"
ARTICLE_TEXT = f"Fish & chips {FIRST} More See this. {SECOND}"
LINKS = (
    "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About us</a></ul>"
)
LAYOUTS = [
    f"""<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <aside><p>{ASIDE}</aside><div class="ad-slot">{ASIDE}</div></article>
        <section id=comments><h2>Comments</h2><article><p>{ASIDE}</article></section></main>
        <form><label>Email</label><button>Send</button></form><footer><p>{ASIDE}</footer>""",
    f"""<body class="single sidebar-left"><div class="cookie-banner">We use cookies.</div>
        <div id=menu>{LINKS}</div><div class=wrap><div class="post-body">{ARTICLE_HTML}</div>
        <div class=commentList><div class=comment><b>ann</b><p>{ASIDE}</div></div>
        <div class=sidebar><p>{ASIDE}</div></div><div id=footer>© 2024 The Site</div>""",
    f"<div>{LINKS}</div><div class=x1>{ARTICLE_HTML}</div><div>{LINKS}</div><div>© The Site</div>",
]


def _extract_block_texts(html: str | None) -> list[str]:
    return [block.text for block in split_page(html).blocks]


@pytest.mark.parametrize(
    ("html", "leaves"),
    [
        ("<P>a<b>b</B>\n\t c<br>d<p>e", ["ab c", "d", "e"]),
        (
            "1 < 2 &lt;p&gt; &amp;amp; &#233;&#xE9; &amp &am",
            ["1 < 2 <p> &amp; éé & &am"],
        ),
        (
            "a<script>'</p><!--'</SCRIPT >b<style>p{}</style><!-- <p> -->c<title>t</title>",
            ["abc"],
        ),
        (
            "<p title='>'>a<span hidden>x<span>y</span>z</span>b<svg><g>x</g></svg><svg/>c",
            ["abc"],
        ),
        (
            "</div>a</p>b<div style='display: none'><p>x</div><div class=\"cut",
            ["a", "b"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 5000 + "deep &#" + "9" * 5000, ["deep �"]),
        (None, []),
    ],
    ids=range(8),
)
def test_split_page_returns_visible_text_blocks(html, leaves):
    assert _extract_block_texts(html) == leaves


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x", "<p>", "<li", "</", "<!--", "<a href>", "<svg>"]
        )
    )
)
def test_arbitrary_markup_yields_finite_features_per_block(fragments):
    page = split_page("".join(fragments))
    features = extract_block_features([page])
    assert (
        features.shape == (len(infer_labels_from_markup(page)), NUM_FEATURES)
        and np.isfinite(features).all()
    )


def test_infers_labels_only_from_explicit_markup():
    explicit_html = (
        "a<article>b<div class=ad>c</div></article><div id=comments><article>d"
    )
    assert infer_labels_from_markup(split_page(explicit_html)).tolist() == [0, 1, 0, 0]
    assert np.isnan(infer_labels_from_markup(split_page(LAYOUTS[2]))).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(3, 4, 2)
    lengths = np.array([2, 0, 5, 1])
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    features = rng.normal(size=(8, 3))
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1])

    def compute_loss() -> float:
        return -np.nansum(
            np.log(np.abs(1 - labels - network.predict(features, lengths)))
        ) / len(features)

    for name, gradient in network.gradients(features, lengths, labels).items():
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_bilstm_learns_bidirectional_context():
    rng, network = np.random.default_rng(0), BiLstm(2)
    sequences = np.zeros((64, 9, 2), np.float32)
    sequences[:, 0, 0], sequences[:, -1, 1] = endpoints = rng.integers(2, size=(2, 64))
    labels = np.repeat(endpoints.min(axis=0), 9).reshape(64, 9).astype(np.float32)
    network.fit(sequences, labels, updates=150)
    assert (
        (network.predict(sequences.reshape(-1, 2), np.full(64, 9)) > 0.5) == labels.flat
    ).all()


@pytest.fixture(scope="module")
def labeller(spark, small_sample) -> BlockLabeller:
    return BlockLabeller.fit(read_corpus(spark, small_sample, "pages"))


def test_labeller_generalizes_to_unseen_layouts_and_words(labeller):
    words = generate_words(9, 5000)
    pages, labels = zip(
        *(generate_synthetic_page(words, seed) for seed in range(10_000, 10_300))
    )
    probabilities = labeller.network.predict(
        extract_block_features(pages), np.array(list(map(len, labels)))
    )
    assert np.mean((probabilities >= 0.5) == np.concatenate(labels)) > 0.98


def test_extracts_full_article_for_each_row(spark, labeller):
    long_html = f"<nav>{LINKS}</nav><article>{f'<p>{ASIDE}' * 12_000}</article><footer>©</footer>"
    cases = [(html, ARTICLE_TEXT) for html in (*LAYOUTS, LAYOUTS[0])]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}", ""),
        (long_html, " ".join([ASIDE] * 12_000)),
    ]
    pages_df = spark.createDataFrame(
        [(None, html) for html, _ in cases], "page_id long, html string"
    )
    rows = labeller.extract(
        with_conflicting_columns(pages_df, "text", "n_blocks")
    ).collect()
    assert [row.text == text for row, (_, text) in zip(rows, cases)] == [True] * len(
        cases
    )


def test_saved_labeller_round_trips_and_rejects_overwrite(spark, labeller, tmp_path):
    labeller.save(spark, str(tmp_path))
    pages_df = spark.createDataFrame([(html,) for html in LAYOUTS], "html string")
    rows = BlockLabeller.load(spark, str(tmp_path)).extract(pages_df).collect()
    assert [row.text for row in rows] == [ARTICLE_TEXT] * len(LAYOUTS)
    with pytest.raises(FileExistsError):
        labeller.save(spark, str(tmp_path))


def test_fit_and_extract_handle_empty_input(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        BlockLabeller.fit(pages_df, layouts=10, updates=2).extract(pages_df).collect()
        == []
    )
