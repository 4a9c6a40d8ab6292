"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Prefix filtering assigns sets to *tiles*, buckets keyed by rare token and size band; similar sets
always share one (Xiao et al., 2008). Within a tile, the Hamming distance between two signatures
gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020). Only pairs that pass this
filter are verified by intersecting their sorted token arrays. Tile size is not capped: large tiles
are split into blocks that are compared in separate tasks.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.corpus import get_texts_by_id
from shopmart.llm.shingle_sets import SIGNATURE_WORDS, shingle_sets
from shopmart.llm.tasks import map_slices
from shopmart.operators.graph import connected_components
from shopmart.operators.skew import join_lookup, salted_join
from shopmart.scratch import materialize, set_aside

# Tiles with more sets than this count as large: even their matching pairs may be too many to list.
LARGE_GROUP_SIZE = 12
# Approximate number of sets on each side of a comparison block within a tile.
BLOCK_SIDE = 512
_MIN_BAND_RATIO = 1.1
_SKETCH_COLUMNS = ("doc_id", "size", "shared", "reach", "signature", "group")


def _compute_intersection_weights(
    slices: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted intersection size of each pair's sorted token arrays."""
    for batch in slices:
        overlaps = np.zeros(len(batch), np.int64)
        rows = zip(batch["tokens"], batch["weights"], batch["other_tokens"])
        for i, scalars in enumerate(rows):
            tokens, weights, other_tokens = (
                scalar.values.to_numpy() for scalar in scalars
            )
            match_mask = (
                other_tokens.take(other_tokens.searchsorted(tokens), mode="clip")
                == tokens
            )
            overlaps[i] = weights[match_mask].sum()
        pairs = batch.select(["doc_id", "other_id", "sizes"])
        yield pairs.append_column("overlap", pa.array(overlaps))


def _remap_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with its connected component id, if it has one."""
    joined = join_lookup(
        df, components.toDF("group", "merged"), "group", salt_by="doc_id"
    )
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


class JaccardJoin:
    """Finds document pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, split on ASCII whitespace and ASCII-lowercased.
    Shorter texts produce one shingle. Null texts and texts without words produce none and never
    match. The threshold is inclusive. Rows with a null ``doc_id`` are dropped, duplicate ids count
    once, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.75):
        if width < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold from 0.001 to 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        sets = set_aside(
            shingle_sets(get_texts_by_id(docs), width, self._threshold), "shingle-sets"
        )
        self._arrays = sets.where(F.size("reaches") > 0)

        # Identical sets contain only shared shingles. Join only the one with the minimum id.
        fingerprint = F.struct(F.xxhash64("tokens"), F.get("tokens", 0))
        may_be_duplicate = (F.col("shared") == F.col("size")) & (F.col("size") > 0)
        sets = sets.withColumn("identity", F.when(may_be_duplicate, fingerprint))
        dup_groups = sets.where(may_be_duplicate).groupBy("identity")
        canonical = materialize(dup_groups.agg(F.min("doc_id").alias("least")))
        sets = join_lookup(sets, canonical, "identity", salt_by="doc_id")
        self._sets = sets.withColumn("group", F.coalesce("least", "doc_id"))
        canonical = self._sets.where(
            (F.col("group") == F.col("doc_id")) & (F.size("reaches") > 0)
        )
        prefix = F.slice("tokens", 1, F.size("reaches"))
        self._originals = materialize(
            canonical.withColumn("tokens", prefix).drop("weights", "identity", "least")
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``original_id``.

        ``original_id`` is the canonical document: the minimum id with an identical shingle set.
        """
        sets = self._sets.select("doc_id", "size", "group")
        return sets.toDF("doc_id", "n_shingles", "original_id")

    def pairs(self) -> DataFrame:
        """Return matching canonical documents as ``doc_id`` < ``other_id``, with their ``jaccard``.

        The output is quadratic in the number of near-duplicates of a text; :meth:`components`
        avoids this.
        """
        matches = self._verified(self._candidates(self._originals))
        jaccard = F.col("overlap") / (F.col("sizes") - F.col("overlap"))
        return matches.select("doc_id", "other_id", jaccard.alias("jaccard"))

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id`` (minimum connected id).

        Members of each large tile are first compared with one representative. This connects most
        near-duplicates, so the main join can skip pairs that are already connected.
        """
        initial_components = connected_components(
            self._verified(self._to_leaders()).drop("sizes", "overlap")
        )
        canonical = _remap_groups(self._originals, initial_components)
        edges = self._verified(self._candidates(canonical)).drop("sizes", "overlap")
        sets = _remap_groups(
            self._sets, connected_components(edges.union(initial_components))
        )
        return sets.select("doc_id", "size", "group").toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= size_sum * numerator

    def _in_tiles(self, sets: DataFrame) -> DataFrame:
        """Explode each set to one row per ``tile``. Pairs join in the smaller set's size band."""
        numerator, denominator = self._threshold.as_integer_ratio()
        log_step = math.log(max(denominator / numerator, _MIN_BAND_RATIO))
        min_size = F.ceil(F.col("size") * numerator / denominator)
        max_size = F.least("size", "reach")
        bands = F.sequence(
            F.floor(F.log(min_size) / log_step), F.floor(F.log(max_size) / log_step)
        )
        return (
            sets.select(
                "*", F.inline(F.arrays_zip("tokens", "reaches")).alias("token", "reach")
            )
            .withColumn("band", F.explode(bands))
            .select(
                F.xxhash64("token", "band").alias("tile"),
                *_SKETCH_COLUMNS,
                "centrality",
            )
        )

    def _to_leaders(self) -> DataFrame:
        """Pair each set in a large tile with that tile's highest-centrality set."""
        entries = self._in_tiles(self._originals).select("tile", "doc_id", "centrality")
        leader_id = F.max(F.struct("centrality", "doc_id"))["doc_id"]
        tiles = entries.groupBy("tile").agg(
            leader_id.alias("other_id"), F.count("*").alias("sets")
        )
        large_tiles = materialize(tiles.where(F.col("sets") > LARGE_GROUP_SIZE))
        pairs = join_lookup(entries, large_tiles, "tile", salt_by="doc_id", how="inner")
        return pairs.where(F.col("doc_id") != F.col("other_id")).select(
            "doc_id", "other_id"
        )

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return pairs from different groups that share a tile and pass the overlap bound.

        At least one set in each pair is outside the tile's largest group (``is_stray``), so the
        cost per tile is its total set count times the number of sets outside that group.
        """
        entries = self._in_tiles(sets).drop("centrality")
        largest_group = F.max(F.struct("count", "group"))
        set_count = F.sum("count")
        tiles = entries.groupBy("tile", "group").count().groupBy("tile")
        tiles = tiles.agg(
            largest_group["group"].alias("main_group"),
            F.ceil(set_count / BLOCK_SIDE).alias("rows"),
            F.ceil((set_count - largest_group["count"]) / BLOCK_SIDE).alias("columns"),
        )
        multi_group_tiles = materialize(tiles.where(F.col("columns") > 0))
        entries = join_lookup(
            entries, multi_group_tiles, "tile", salt_by="doc_id", how="inner"
        )
        entries = entries.withColumn("is_stray", F.col("group") != F.col("main_group"))

        def assign_blocks(
            df: DataFrame, alias: str, hash_col: str, explode_col: str
        ) -> DataFrame:
            return df.select(
                "tile",
                F.pmod(F.xxhash64("doc_id"), F.col(hash_col)).alias(hash_col),
                F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1)).alias(
                    explode_col
                ),
                F.struct(*_SKETCH_COLUMNS, "is_stray").alias(alias),
            )

        right = assign_blocks(entries.where("is_stray"), "b", "columns", "rows")
        joined = assign_blocks(entries, "a", "rows", "columns").join(
            right, ["tile", "rows", "columns"]
        )
        a, b = F.col("a"), F.col("b")
        hamming_distance = sum(
            F.bit_count(a["signature"][i].bitwiseXOR(b["signature"][i]))
            for i in range(SIGNATURE_WORDS)
        )
        max_overlap = F.shiftright(a["shared"] + b["shared"] - hamming_distance, 1)
        return joined.where(
            (~a["is_stray"] | (a["group"] < b["group"]))
            & (a["size"] <= b["reach"])
            & (b["size"] <= a["reach"])
            & self._is_enough(max_overlap, a["size"] + b["size"])
        ).select(a["doc_id"].alias("doc_id"), b["doc_id"].alias("other_id"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold, with exact ``overlap`` and summed ``sizes``."""
        id_cols = pairs.columns
        pairs = materialize(
            pairs.select(F.least(*id_cols), F.greatest(*id_cols))
            .toDF(*id_cols)
            .distinct()
        )
        left = self._arrays.select("doc_id", "size", "tokens", "weights")
        right = left.drop("weights").toDF("other_id", "other_size", "other_tokens")
        joined = salted_join(pairs, left, "doc_id", salt_by="other_id", how="inner")
        joined = salted_join(
            joined, right, "other_id", salt_by="doc_id", how="inner", keys_like=pairs
        )
        joined = joined.withColumn("sizes", F.col("size") + F.col("other_size"))
        schema = "doc_id bigint, other_id bigint, sizes bigint, overlap bigint"
        overlaps = map_slices(joined, "tokens", _compute_intersection_weights, schema)
        return overlaps.where(self._is_enough(F.col("overlap"), F.col("sizes")))
