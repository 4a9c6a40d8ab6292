"""A folder of Parquet tables with atomic multi-table commits.

Parquet has no transactions: an interrupted overwrite corrupts the table, and a retried append
duplicates rows. Every write therefore goes to a new subfolder, and a small release manifest
then lists the subfolders that make up each table::

    fact_sales/write=3f2a.../order_month=2024-01-01/part-....parquet
    _releases/0000000007.json

The manifest also records each load's progress, so data and progress are always consistent.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from shopmart.scratch import new_scratch_path
from shopmart.sources.files import Folder
from shopmart.sources.tables import literal_rows, write_table

Partition = date | int | None

logger = logging.getLogger(__name__)

_RELEASES_DIR = "_releases"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Table:
    """Table metadata. ``folders`` are relative to the table's root subfolder, ``home``."""

    home: str
    schema: dict
    partition_by: str | None
    folders: list[str]

    @staticmethod
    def empty(home: str, schema: StructType, partition_by: str | None) -> "_Table":
        if partition_by and not isinstance(
            schema[partition_by].dataType, (DateType, IntegralType)
        ):
            raise TypeError(
                f"Partition column {partition_by} must hold dates or integers"
            )
        return _Table(home, schema.toNullable().jsonValue(), partition_by, folders=[])

    def with_folders(self, folders: list[str]) -> "_Table":
        return _Table(self.home, self.schema, self.partition_by, folders)

    def only(self, partitions: Collection[Partition]) -> "_Table":
        return self.with_folders(
            [f for f in self.folders if _parse_partition_value(f) in partitions]
        )

    def without(self, partitions: Collection[Partition]) -> "_Table":
        return self.with_folders(
            [f for f in self.folders if _parse_partition_value(f) not in partitions]
        )


def _parse_partition_value(folder: str) -> Partition:
    raw_value = folder.rpartition("=")[2]
    if raw_value == _NULL_PARTITION:
        return None
    return (
        int(raw_value)
        if raw_value.lstrip("-").isdigit()
        else date.fromisoformat(raw_value)
    )


def _release_file(release: int) -> str:
    return f"{_RELEASES_DIR}/{release:010d}.json"


def _find_latest_release(folder: Folder) -> int:
    """Find the latest release by exponential search, relying on consecutive release numbers."""
    latest, step = 0, 1
    while step:
        if folder.exists(_release_file(latest + step)):
            latest, step = latest + step, 2 * step
        else:
            step //= 2
    return latest


def collect_partition_values(df: DataFrame, column: str) -> set[Partition]:
    """Collect distinct partition values. Assumes low cardinality (days, months or years)."""
    return {row[0] for row in df.select(column).distinct().collect()}


class Warehouse:
    """A snapshot of the tables in a folder, as of the latest release when it was opened.

    Writes are visible to this instance immediately, and to other readers after :meth:`publish`.
    Supports one writer and any number of concurrent readers. If ``path`` is omitted, a new
    folder is created in the cluster's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or new_scratch_path(spark, "warehouse"))
        self.path = self._folder.path
        self.release = _find_latest_release(self._folder)
        self.progress: dict[str, Any] = {}
        self._tables: dict[str, _Table] = {}
        self._own_folders: set[str] = set()
        if self.release:
            manifest = json.loads(self._folder.read_text(_release_file(self.release)))
            self.progress = manifest["progress"]
            self._tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def is_blank(self, name: str) -> bool:
        """Return True if a table has no data files, e.g. because it was just declared."""
        return not self._tables[name].folders

    def partitions(self, name: str) -> set[Partition]:
        """Return the non-empty partitions of a partitioned table."""
        return {_parse_partition_value(folder) for folder in self._tables[name].folders}

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning to ``partitions`` before any files are listed."""
        table = self._tables[name]
        return self._scan(table if partitions is None else table.only(partitions))

    def _scan(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            # limit(0) lets the optimizer eliminate joins and unions with this empty table.
            return literal_rows(self.spark, [], schema).limit(0)
        base_path = f"{self.path}/{table.home}"
        paths = [f"{base_path}/{folder}" for folder in table.folders]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*schema.names)

    def declare(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, _Table.empty(name, schema, partition_by))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        row_count: int | None = None,
    ) -> None:
        """Create or replace a table and its schema. An estimated ``row_count`` sizes the tasks."""
        empty_table = _Table.empty(name, df.schema, partition_by)
        self._tables[name] = self._extended(empty_table, df, row_count)

    def replace_with_accepted(
        self,
        name: str,
        df: DataFrame,
        columns: Sequence[str],
        partition_by: str,
        row_count: int | None = None,
    ) -> DataFrame:
        """Replace a table with the ``accepted`` rows that have a non-null partition value.

        Returns the rejected rows. ``df`` is written only once: rejected rows are routed, with
        all their columns, to the null partition, which is then excluded from the table.
        """
        partition_value = F.when(F.col("accepted"), F.col(partition_by))
        routed_df = df.withColumns(
            {
                "set_aside": F.when(partition_value.isNull(), F.struct("*")),
                partition_by: partition_value,
            }
        ).select(*columns, "set_aside")
        staged = self._extended(
            _Table.empty(name, routed_df.schema, partition_by), routed_df, row_count
        )
        table = _Table.empty(name, df.select(*columns).schema, partition_by)
        self._tables[name] = table.with_folders(staged.without([None]).folders)
        return self._scan(staged.only([None])).select("set_aside.*")

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._tables[name] = self._tables[name].with_folders([])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Columns are matched by name, and extra columns are ignored."""
        self._tables[name] = self._extended(self._tables[name], df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[Partition],
        row_count: int | None = None,
    ) -> None:
        """Drop the given partitions, even those with no rows in ``df``, then append ``df``."""
        self._tables[name] = self._extended(
            self._tables[name].without(partitions), df, row_count
        )

    def _extended(
        self, table: _Table, df: DataFrame, row_count: int | None = None
    ) -> _Table:
        write_dir = f"write=w{uuid.uuid4().hex}"
        aligned_df = df.to(StructType.fromJson(table.schema))
        partition_by = [table.partition_by] if table.partition_by else []
        write_table(
            aligned_df,
            f"{self.path}/{table.home}/{write_dir}",
            partition_by,
            row_count=row_count,
        )
        new_folders = [write_dir]
        if partition_by:
            new_folders = [
                f"{write_dir}/{child}"
                for child in self._folder.children(f"{table.home}/{write_dir}")
            ]
        self._own_folders.update([f"{table.home}/{folder}" for folder in new_folders])
        return table.with_folders(table.folders + new_folders)

    def compact(self, name: str) -> None:
        """Compact partitions that repeated appends have fragmented into small files."""
        table = self._tables[name]
        if table.partition_by:
            write_counts = Counter(map(_parse_partition_value, table.folders))
            if fragmented := {
                partition for partition, count in write_counts.items() if count > 1
            }:
                self.replace_partitions(name, self.read(name, fragmented), fragmented)
        elif len(table.folders) > 1:
            self.replace(name, self.read(name).hint("rebalance"))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table without moving data, replacing any existing table named ``new_name``."""
        self._tables[new_name] = self._tables.pop(name)

    def publish(self, **progress: Any) -> None:
        """Atomically commit all pending writes and ``progress`` as a new release."""
        manifest = {
            "release": self.release + 1,
            "progress": {**self.progress, **progress},
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self._folder.create_text(
            _release_file(manifest["release"]), json.dumps(manifest, indent=1)
        )
        self.release, self.progress = manifest["release"], manifest["progress"]
        logger.info("Published release %d of %s: %s", self.release, self.path, progress)

    def _used_folders(self) -> set[str]:
        return {
            f"{t.home}/{folder}" for t in self._tables.values() for folder in t.folders
        }

    def discard_own_leftovers(self) -> None:
        """Delete folders written by this instance that the latest release does not reference."""
        for folder in (
            self._own_folders - Warehouse(self.spark, self.path)._used_folders()
        ):
            self._folder.discard(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by overwrites and unpublished writes.

        They are not deleted here, since a reader may still be on an earlier release. A
        retention job can remove them once those readers and any active writer have finished.
        """
        referenced = self._used_folders()
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_dir in self._folder.children(""):
            for child in self._folder.children(table_dir):
                write_dir = f"{table_dir}/{child}"
                if write_dir in referenced_parents:
                    candidates += [
                        f"{write_dir}/{partition_dir}"
                        for partition_dir in self._folder.children(write_dir)
                    ]
                elif child.startswith("write="):
                    candidates.append(write_dir)
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]
