"""Bucketed shuffle for workloads that emit one small record per word of a corpus.

As Spark rows, these records would be several times the size of the text. Instead, each task packs
its records for a bucket into a single compressed row, and each bucket is processed as one
``applyInArrow`` group. The bucket count scales with the input, so bucket size stays bounded.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import get_shuffle_partitions
from shopmart.llm.arrays import lengths_to_offsets, find_run_starts
from shopmart.llm.tasks import BATCH_BYTES
from shopmart.llm.words import mix64

PACKED_RECORDS_SCHEMA = "route int, records binary"
# Text is converted to records in slices of this size; larger slices pack more records per block.
TEXT_PER_SLICE = BATCH_BYTES
RECORDS_PER_BUCKET = 1_000_000
_MIN_RECORDS_PER_BUCKET = 20_000
# Maximum number of blocks per slice. Higher bucket counts require intermediate shuffles.
FAN_OUT = 4096

# Partial reducer: takes the bucket ids and columns of a subset of records and updates the columns
# in place with what that subset alone determines. Returns the indices of the resolved records,
# which may now go to any bucket, and the keys to redistribute them by.
BucketReducer = Callable[..., tuple[np.ndarray, np.ndarray]]


def bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return a bucket count that bounds bucket size and divides evenly across tasks."""
    num_tasks = min(
        get_shuffle_partitions(spark), num_records // _MIN_RECORDS_PER_BUCKET + 1
    )
    return num_tasks * math.ceil(max(num_records, 1) / RECORDS_PER_BUCKET / num_tasks)


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions records into ``count`` buckets. ``fields`` lists their NumPy dtypes."""

    count: int
    fields: Sequence[str]
    fan_out: int = FAN_OUT

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to a bucket id."""
        return ((mix64(keys) >> 32) * np.uint64(self.count) >> 32).astype(np.int32)

    def pack(
        self, bucket_ids: np.ndarray, *columns: np.ndarray, routes: int = 0
    ) -> pa.RecordBatch:
        """Pack columnar records into compressed blocks with :data:`PACKED_RECORDS_SCHEMA`."""
        routes = min(routes or self.fan_out, self.count)
        route_ids = (bucket_ids % routes).astype(np.min_scalar_type(routes))
        order = np.argsort(route_ids, kind="stable")
        route_ids = route_ids[order]
        fields = [
            values.astype(dtype, copy=False)
            for values, dtype in zip(columns, self.fields)
        ]
        if routes < self.count:
            fields.append(bucket_ids.astype("i4"))
        # Transpose records into byte planes so that unused bytes compress to almost nothing.
        offsets = lengths_to_offsets([values.itemsize for values in fields])
        planes = np.empty((offsets[-1], len(order)), np.uint8)
        for values, (start, end) in zip(fields, pairwise(offsets)):
            planes[start:end] = (
                values.take(order).view(np.uint8).reshape(-1, end - start).T
            )
        run_starts = find_run_starts(route_ids)
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(planes[:, a:b].tobytes())
            for a, b in pairwise([*run_starts, len(route_ids)])
        ]
        block_routes = pa.array(route_ids[run_starts].astype(np.int32))
        return pa.record_batch(
            [block_routes, pa.array(blocks, pa.binary())], ["route", "records"]
        )

    def apply(
        self,
        blocks: DataFrame,
        func: Callable[..., pa.RecordBatch],
        schema: str,
        reducer: BucketReducer | None = None,
    ) -> DataFrame:
        """Call ``func`` once per bucket with the columns of its records, in no guaranteed order.

        During intermediate shuffles, ``reducer`` limits skew from hot keys that most slices emit.
        """
        routes = self.fan_out
        while routes < self.count:
            salt = F.pmod(F.xxhash64("records"), math.ceil(self.count / routes))
            routes *= self.fan_out
            groups = blocks.withColumn("lane", salt).groupBy("route", "lane")
            repack = _wrap_record_function(
                [*self.fields, "i4"], partial(self._repack, routes, reducer)
            )
            blocks = groups.applyInArrow(repack, PACKED_RECORDS_SCHEMA)
        num_partitions = min(self.count, get_shuffle_partitions(blocks.sparkSession))
        groups = blocks.repartitionById(num_partitions, "route").groupBy("route")
        return groups.applyInArrow(_wrap_record_function(self.fields, func), schema)

    def _repack(
        self, routes: int, reducer: BucketReducer | None, *arrays: np.ndarray
    ) -> pa.RecordBatch:
        *columns, bucket_ids = arrays
        if reducer:
            # Keep resolved records within their route's buckets to respect the fan-out limit.
            (resolved_idx, keys), stride = (
                reducer(bucket_ids, *columns),
                routes // self.fan_out,
            )
            route_buckets = np.arange(bucket_ids[0] % stride, self.count, stride)
            bucket_ids[resolved_idx] = route_buckets[
                mix64(keys) % np.uint64(len(route_buckets))
            ]
        return self.pack(bucket_ids, *columns, routes=routes)


def _unpack_records(blocks: pa.Table, dtypes: Sequence[str]) -> list[np.ndarray]:
    offsets = lengths_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    # Sort for determinism: a retried task packs identical bytes, which hash to the same salt.
    payloads = map(
        zstandard.ZstdDecompressor().decompress, sorted(blocks["records"].to_pylist())
    )
    planes = np.hstack(
        [np.frombuffer(buf, np.uint8).reshape(offsets[-1], -1) for buf in payloads]
    )
    return [
        np.stack(planes[start:end], axis=1).view(dtype).ravel()
        for dtype, (start, end) in zip(dtypes, pairwise(offsets))
    ]


def _wrap_record_function(
    dtypes: Sequence[str], func: Callable[..., pa.RecordBatch]
) -> Callable[[pa.Table], pa.Table]:
    def process_group(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(*_unpack_records(blocks, dtypes))])

    return process_group
