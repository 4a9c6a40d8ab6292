"""Main text extraction from web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM classifies each block from its tag path
and hashed words, using the whole page as context (based on Leonhardt, Anand and Khosla,
"Boilerplate Removal using a Neural Sequence Labeling Model", 2020). No manual labels are needed.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.arrays import lengths_to_offsets, to_strings
from shopmart.llm.corpus import bounded_sample
from shopmart.llm.html_blocks import split_page
from shopmart.llm.html_features import (
    NUM_FEATURES,
    extract_block_features,
    infer_labels_from_markup,
)
from shopmart.llm.html_layouts import generate_synthetic_page
from shopmart.llm.lstm import BiLstm
from shopmart.llm.model_files import load_arrays, save_arrays
from shopmart.llm.tasks import replace_column

# Larger pages are excluded from training to bound the sample's memory use and the time per update.
_LARGEST_EXAMPLE_BYTES = 200_000
_LONGEST_EXAMPLE_BLOCKS = 400
_FILE_NAME = "block-labeller"
_OUTPUT_SCHEMA = "text string, n_blocks int, n_kept int"


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies page blocks as main content or boilerplate (menus, adverts, comments, etc.)."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 300,
        layouts: int = 1200,
        updates: int = 300,
    ) -> "BlockLabeller":
        """Train on up to ``max_pages`` sampled pages plus ``layouts`` synthetic pages.

        Synthetic pages are built from the sample's words. Sampled pages provide labels only where
        their markup is explicit; if none is, training relies on the synthetic pages alone.
        """
        small_df = pages.select("html").where(
            F.octet_length("html") <= _LARGEST_EXAMPLE_BYTES
        )
        sample = bounded_sample(small_df, "html", max_pages, pages.count()).toArrow()
        parsed = list(map(split_page, dict.fromkeys(to_strings(sample["html"]))))
        words = [
            word
            for page in parsed
            for block in page.blocks
            for word in block.text.split()
        ]
        words = words or [f"w{i}" for i in range(1000)]
        examples = [(page, infer_labels_from_markup(page)) for page in parsed]
        examples += [generate_synthetic_page(words, seed) for seed in range(layouts)]
        examples = [
            pair for pair in examples if 0 < len(pair[1]) <= _LONGEST_EXAMPLE_BLOCKS
        ]
        network = BiLstm(NUM_FEATURES)
        if examples:
            train_pages, labels = zip(*examples)
            offsets = lengths_to_offsets(list(map(len, labels)))[1:-1]
            network.fit(
                np.split(extract_block_features(train_pages), offsets), labels, updates
            )
        return cls(network)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model weights so that later crawls are extracted consistently."""
        save_arrays(spark, folder, _FILE_NAME, self.network.weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BlockLabeller":
        """Load a saved labeller from ``folder``."""
        network = BiLstm(NUM_FEATURES)
        network.weights = load_arrays(spark, folder, _FILE_NAME)
        return cls(network)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with its main ``text`` and the block counts ``n_blocks`` and ``n_kept``.

        Character references are decoded, whitespace is collapsed, and retained blocks are joined
        with a single space. A null or empty page yields empty text, and malformed markup is parsed
        on a best-effort basis. Each input row produces one output row. Other columns pass through
        unless their names collide with an output column.
        """
        labeller = pages.sparkSession.sparkContext.broadcast(self)
        return replace_column(
            pages, "html", lambda html: labeller.value(html), _OUTPUT_SCHEMA
        )

    def __call__(self, html: pa.Array) -> list[pa.Array]:
        """Return the ``text``, ``n_blocks`` and ``n_kept`` columns for a batch of pages."""
        pages = list(map(split_page, to_strings(html)))
        block_counts = np.array([len(page.blocks) for page in pages], np.int32)
        is_main = (
            self.network.predict(extract_block_features(pages), block_counts) >= 0.5
        )
        offsets = lengths_to_offsets(block_counts)
        texts = [
            " ".join(block.text for block in compress(page.blocks, is_main[start:end]))
            for page, (start, end) in zip(pages, pairwise(offsets))
        ]
        kept_counts = np.diff(lengths_to_offsets(is_main)[offsets]).astype(np.int32)
        return [
            pa.array(texts, pa.string()),
            pa.array(block_counts),
            pa.array(kept_counts),
        ]
