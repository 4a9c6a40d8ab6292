"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import shopmart
from shopmart.llm.corpus import columns_except
from shopmart.scratch import new_scratch_path
from shopmart.sources.files import Folder

SLICE_BYTES = 2 << 20
# Spark's 64 MB default is too large: the JVM and Python hold several off-heap copies of a batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
# Spark batches slightly exceed their size limit; tolerate this to avoid an extra slice.
_SIZE_TOLERANCE_FACTOR = 1.1
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set a small Arrow batch size if none is set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    package_dir = Path(shopmart.__file__).parent
    # A package loaded from an archive was already distributed with ``--py-files``.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "library"))
    file_name = f"shopmart-{uuid.uuid4().hex}.zip"
    folder.create(file_name, buffer.getvalue())
    sc.addPyFile(f"{folder.full_path()}/{file_name}")
    _shipped_app_ids.add(sc.applicationId)


def _split_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch evenly at row boundaries, with about ``slice_bytes`` of ``column`` per slice."""
    values = batch[column]
    length_fn, item_bytes = (
        (pc.list_value_length, 4)
        if pa.types.is_nested(values.type)
        else (pc.binary_length, 1)
    )
    row_sizes = (
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) * item_bytes
        + _ROW_BYTES
    )
    target_size = row_sizes.sum() / (
        row_sizes.sum() // (_SIZE_TOLERANCE_FACTOR * slice_bytes) + 1
    )
    starts = np.flatnonzero(
        np.diff((row_sizes.cumsum() - row_sizes) // target_size, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch[start:end]


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over slices sized by the bytes in ``column`` rather than by row count."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, column, slice_bytes)
        )
        # Python workers are reused, so release unused memory between tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def replace_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, which ``func`` derives row by row."""
    derived_schema = StructType.fromDDL(schema)
    input_df = df.select(*columns_except(df, [column, *derived_schema.names]), column)
    # ``mapInArrow`` does not support all column names, so rename passthrough columns by position.
    passthrough_cols = input_df.columns[:-1]
    input_df = input_df.toDF(*[f"_{i}" for i in range(len(passthrough_cols))], column)
    output_schema = StructType([*input_df.schema.fields[:-1], *derived_schema.fields])

    def transform_slices(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *passthrough, values in (batch.columns for batch in slices):
            yield pa.record_batch(
                [*passthrough, *func(values)], names=output_schema.names
            )

    return map_slices(input_df, column, transform_slices, output_schema).toDF(
        *passthrough_cols, *derived_schema.names
    )
