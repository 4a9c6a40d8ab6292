"""Merge-on-read tables whose upserts write only the changed keys.

Upserted rows are appended to ``<name>_recent`` and supersede rows with the same key in
``<name>_base``. The two are compacted once the recent rows exceed a fraction of the base, which
keeps write amplification bounded as the table grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmart.sources.warehouse import Warehouse

MERGE_THRESHOLD_RATIO = 0.25


class KeyedTable:
    """A warehouse table with one or a few rows per key. Upsert at most once per release."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self._warehouse = warehouse
        self._keys = list(keys)
        self._base = f"{name}_base"
        self._recent = f"{name}_recent"

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._warehouse.declare(self._base, schema)
        self._warehouse.declare(
            self._recent, StructType(list(schema)).add("release", "long")
        )

    def is_blank(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return self._warehouse.is_blank(self._base)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        base, recent = map(self._warehouse.read, (self._base, self._recent))
        columns = base.columns
        if keys_df is not None:
            base, recent = (
                df.join(keys_df, keys_df.columns, "semi") for df in (base, recent)
            )
        if self._warehouse.is_blank(self._recent):
            return base.select(columns)
        release_rank = F.rank().over(
            Window.partitionBy(self._keys).orderBy(F.desc("release"))
        )
        latest = recent.withColumn("age", release_rank).where(F.col("age") == 1)
        return (
            base.join(recent, self._keys, "anti")
            .select(columns)
            .union(latest.select(columns))
        )

    def upsert(self, updates: DataFrame) -> None:
        """Insert ``updates``, replacing all existing rows with the same keys."""
        warehouse = self._warehouse
        if self.is_blank():
            warehouse.append(self._base, updates)
            return
        warehouse.append(
            self._recent, updates.withColumn("release", F.lit(warehouse.release + 1))
        )
        base_count, recent_count = (
            warehouse.read(name).count() for name in (self._base, self._recent)
        )
        if recent_count > MERGE_THRESHOLD_RATIO * base_count:
            warehouse.replace(self._base, self.read())
            warehouse.clear(self._recent)
