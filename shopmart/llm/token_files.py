"""Read and write a corpus as a single stream of token ids in compressed binary files.

Documents are stored in ascending id order. Each task writes the files for its own range partition,
and a Parquet *manifest* then lists the files with their offsets in the stream. Each file has the
following layout, with all numbers stored as little-endian 64-bit integers:

    blocks        token ids in patched frame-of-reference blocks (:mod:`shopmart.llm.pfor`)
    block index   the byte offset of each block, plus the end offset of the last
    doc ids       the id of each document
    doc index     the token offset of each document, plus the end offset of the last
    footer        the block count, the document count and the eight magic bytes ``PFORTOK1``

Each task attempt uses unique file names, and only files listed in the manifest are committed. At
worst, a lost executor leaves an orphaned file that is never read.
"""

import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.arrays import lengths_to_offsets, find_run_starts, to_binary, to_lists
from shopmart.llm.corpus import get_texts_by_id
from shopmart.llm.pfor import BLOCK, decode_blocks, encode_blocks
from shopmart.llm.tasks import map_slices, prepare_workers
from shopmart.operators.ordering import with_running_sums
from shopmart.scratch import materialize
from shopmart.sources.files import Folder

# Maps a batch of texts to their concatenated token ids and the offset of each text's ids.
TokenEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<qq8s")
_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
_TOKENS_PER_READ = 1 << 19


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class _FileWriter:
    """Appends documents to one file, buffering only the token ids of an incomplete block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._pending = np.empty(0, np.uint32)
        self._block_starts = []
        self._doc_ids = []
        self._lengths = []

    def append(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) // BLOCK * BLOCK]
        )
        self._write_blocks(full_blocks)

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, offsets = encode_blocks(token_ids, self._percentile)
        self._block_starts.append(self._stream.tell() + offsets[:-1])
        self._stream.write(data)

    def finish(self) -> dict[str, int]:
        """Flush buffered ids, write the indexes and footer, and return the manifest metadata."""
        self._write_blocks(self._pending)
        block_offsets = np.concatenate([*self._block_starts, [self._stream.tell()]])
        doc_ids = np.concatenate(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        self._stream.write(
            np.concatenate([block_offsets, doc_ids, doc_offsets], dtype="<i8")
        )
        self._stream.write(_FOOTER.pack(len(block_offsets) - 1, len(doc_ids), _MAGIC))
        stats = {
            "n_docs": len(doc_ids),
            "n_tokens": doc_offsets[-1],
            "n_bytes": self._stream.tell(),
        }
        return {"first_doc_id": doc_ids[0], **stats}


class TokenFile:
    """Random-access reader for an open file. ``doc_starts`` holds each document's token offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a token file, or it was cut short.")
        n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1 + 2 * n_docs + 1)
        indexes = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._blocks, self.doc_ids, self.doc_starts = np.split(
            indexes, [n_blocks + 1, -n_docs - 1]
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        start_block = start // BLOCK
        end_block = -(-end // BLOCK)
        offsets = self._blocks[start_block : end_block + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets - offsets[0])[
            start - start_block * BLOCK : end - start_block * BLOCK
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    encode: TokenEncoder,
    eos_token_id: int,
    percentile: float = 90,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, write to a new folder and return the manifest.

    Tasks write through Arrow, so ``path`` must be on HDFS, S3, Google Cloud Storage or a shared
    mount. A null or empty text produces only the EOS token, and an empty table produces no files.
    Rows with a null ``doc_id`` are dropped, the rest are deduplicated by id, and other columns are
    ignored. ``percentile`` percent of each block's ids are stored without a patch.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("A percentile lies between 0 and 100.")
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, path)
    if target.children("manifest"):
        raise FileExistsError(f"{path} already holds token files.")
    folder = target.full_path()
    encoder_bc = spark.sparkContext.broadcast(encode)

    def encode_with_eos(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token_ids, offsets = encoder_bc.value(batch["text"])
        return (
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(token_ids, offsets[1:], eos_token_id),
        )

    def write_partition(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), encoded_batches = _locate(folder), map(encode_with_eos, slices)
        for first_batch in encoded_batches:
            fs.create_dir(root)
            file_name = f"tokens-{first_batch[0][0]:019d}-{uuid.uuid4().hex}.pfor"
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = _FileWriter(stream, percentile)
                for batch in chain([first_batch], encoded_batches):
                    writer.append(*batch)
                    if stream.tell() >= file_bytes:
                        break
                metadata = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": file_name, **metadata}])

    sorted_docs = (
        get_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = materialize(
        map_slices(sorted_docs, "text", write_partition, _MANIFEST_SCHEMA)
    )
    files = with_running_sums(files, ["first_doc_id"], {"start": F.col("n_tokens")})
    manifest = files.withColumn("start", F.col("start") - F.col("n_tokens"))
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which lists each file's sizes and ``start`` offset in the token stream."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )


def _read_files(
    folder: str, packed: bool, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _locate(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_file(f"{root}/{entry['file']}") as stream:
            file = TokenFile(stream)
            batch_starts = find_run_starts(file.doc_starts[:-1] // _TOKENS_PER_READ)
            for start_doc, end_doc in pairwise([*batch_starts, len(file.doc_ids)]):
                offsets = file.doc_starts[start_doc : end_doc + 1]
                token_ids = file.tokens(offsets[0], offsets[-1]).view("<i4")
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": (to_binary if packed else to_lists)(
                            token_ids, offsets - offsets[0]
                        ),
                    }
                )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` offset, ``n_tokens`` and ``ids``, including EOS.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian 32-bit integers.
    """
    prepare_workers(spark)
    folder = Folder(spark, path).full_path()
    manifest = read_manifest(spark, folder)
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(partial(_read_files, folder, packed), schema)
