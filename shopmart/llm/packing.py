"""Best-fit bin packing of documents into training sequences, with source and cluster constraints.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024). Pieces are hash-partitioned into shards of bounded size, so every shard
reflects the corpus's source distribution however skewed it is. Each shard is packed by one task.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.corpus import deduplicate_by_id
from shopmart.llm.tasks import prepare_workers
from shopmart.scratch import materialize, set_aside

# Each shard leaves about one bin partially filled, which is under 0.1% of its bins.
PIECES_PER_SHARD = 4096
# A source or cluster is "crowded" if the bins it needs exceed both this fraction and this count.
_CROWDED_SHARE, _FEW_BINS = 0.2, 4
_PLACEMENT_SCHEMA = """
    doc_id bigint, piece int, piece_start bigint, n_tokens bigint,
    bin_id bigint, bin_offset bigint"""


@dataclass(slots=True)
class _Bin:
    """A bin's constraint state, with bitmaps of the sources at their limit and clusters present."""

    full_sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    sizes: list[int],
    sources: list[int],
    clusters: list[int],
    capacity: int,
    per_source: int,
) -> list[tuple[int, int]]:
    """Assign each piece, in order, to the fullest bin that has room for it and no conflict.

    Sources and clusters are small integer codes, or -1 for none. Returns each piece's bin id and
    offset. Ties between equally full bins go to the one created first.
    """
    bins, by_residual, placements = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = (
            0 if code < 0 else 1 << code for code in (source, cluster)
        )
        for i in range(bisect_left(by_residual, (size, 0)), len(by_residual)):
            target_bin = bins[by_residual[i][1]]
            if not (
                target_bin.full_sources & source_bit
                or target_bin.clusters & cluster_bit
            ):
                residual, bin_id = by_residual.pop(i)
                break
        else:
            target_bin = _Bin()
            residual = capacity
            bin_id = len(bins)
            bins.append(target_bin)
        placements.append((bin_id, capacity - residual))
        target_bin.clusters |= cluster_bit
        target_bin.per_source[source] += 1
        if target_bin.per_source[source] >= per_source:
            target_bin.full_sources |= source_bit
        if residual > size:
            insort(by_residual, (residual - size, bin_id))
    return placements


def _sort_for_packing(
    pieces: pd.DataFrame, capacity: int, per_source: int
) -> pd.DataFrame:
    """Sort pieces by descending length, putting sources and clusters that need many bins first.

    If packed last, their short pieces would each open a new bin with no pieces left to fill it.
    """
    source_size, cluster_size = (
        pieces[name].map(pieces[name].value_counts()).astype(float)
        for name in ("source", "cluster")
    )
    cutoff = max(_CROWDED_SHARE * pieces["n_tokens"].sum() / capacity, _FEW_BINS)
    flagged = pieces.assign(
        crowded=(source_size / per_source > cutoff) | (cluster_size > cutoff)
    )
    sort_order = {"crowded": False, "n_tokens": False, "doc_id": True, "piece": True}
    return flagged.sort_values(list(sort_order), ascending=list(sort_order.values()))


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, per_source: int = 2
) -> DataFrame:
    """Pack documents with ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` columns into bins.

    A bin holds at most ``capacity`` tokens, ``per_source`` pieces per source, and one piece per
    duplicate cluster. A null source or cluster never conflicts. Ties between pieces are broken by
    ``doc_id``, so the result does not depend on input order.

    Returns one row per ``doc_id`` and ``piece``, with its ``piece_start`` in the document,
    ``n_tokens``, ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive. A document
    with a null or non-positive length yields one empty piece with a null bin. Rows with a null id
    are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError(
            "A bin must have room for a token, and for a piece of each source."
        )
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens")
    labels = [F.col(name).cast("string") for name in ("source", "cluster")]
    docs = deduplicate_by_id(
        materialize(docs.select("doc_id", length, *labels)), content="n_tokens"
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = docs.select(
        "*", F.posexplode(starts).alias("piece", "piece_start")
    ).withColumn(
        "n_tokens", F.least(F.col("n_tokens") - F.col("piece_start"), F.lit(capacity))
    )
    num_shards = max(math.ceil(pieces.count() / PIECES_PER_SHARD), 1)

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        non_empty = _sort_for_packing(
            shard[shard["n_tokens"] > 0], capacity, per_source
        )
        codes = [
            pd.factorize(non_empty[name])[0].tolist() for name in ("source", "cluster")
        ]
        packed = pack_best_fit(
            non_empty["n_tokens"].tolist(), *codes, capacity, per_source
        )
        shard = shard.join(
            pd.DataFrame(packed, non_empty.index, ["bin_id", "bin_offset"], "Int64")
        )
        shard["bin_id"] = shard["bin_id"] * num_shards + shard["shard"]
        return shard.drop(columns=["source", "cluster", "shard"])

    prepare_workers(docs.sparkSession)
    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), num_shards)
    )
    return sharded.groupBy("shard").applyInPandas(pack_shard, _PLACEMENT_SCHEMA)


def pack_token_ids(
    docs: DataFrame, capacity: int = 2048, per_source: int = 2
) -> DataFrame:
    """Pack documents as in :func:`pack_sequences`, taking token ``ids`` instead of a length.

    Returns one row per ``bin_id`` with its unpadded ``ids``, plus the ``doc_ids`` and ``offsets``
    of its pieces for building attention masks. Documents without token ids are dropped.
    """
    docs = set_aside(docs.select("doc_id", "source", "cluster", "ids"), "token-ids")
    docs = deduplicate_by_id(docs, content="ids").where(F.size("ids") > 0)
    placements = pack_sequences(
        docs.withColumn("n_tokens", F.size("ids")), capacity, per_source
    )
    # Split before the join to avoid shuffling a long document once per piece.
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(capacity))
    slices = F.transform(starts, lambda start: F.slice("ids", start, capacity))
    pieces = docs.select("doc_id", F.posexplode(slices).alias("piece", "ids"))
    contents = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", "ids"))
    ).alias("held")
    bins = pieces.join(placements, ["doc_id", "piece"]).groupBy("bin_id").agg(contents)
    sequences = bins.select(
        "bin_id", F.flatten("held.ids"), "held.doc_id", "held.bin_offset"
    )
    return sequences.toDF("bin_id", "ids", "doc_ids", "offsets")
