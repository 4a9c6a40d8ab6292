"""Detect files delivered since the last load and split their rows into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions.dates import day_of, timestamp_literal
from shopmart.plans.shop import Shop
from shopmart.sources.files import list_file_versions
from shopmart.sources.tables import extract_path
from shopmart.sources.warehouse import Warehouse


class Delivery:
    """The new and modified files of an extract. Evaluates to false if there are none.

    Files are identified by name, size and modification time, not by timestamps in their rows.
    ``rows`` contains every row of those files and may include previously loaded rows.
    """

    def __init__(self, shop: Shop, extract: str, warehouse: Warehouse, target: str):
        self._warehouse = warehouse
        self._ledger = f"{target}_{extract}_files"
        self._files = list_file_versions(
            shop.spark, [extract_path(shop.source_dir, extract)]
        )
        self.rows = shop.table(extract)
        self._is_new = True
        if self._ledger in warehouse:
            new_files = self._files.join(
                warehouse.read(self._ledger), "version", "anti"
            )
            (min_mtime_micros,) = new_files.agg(
                F.unix_micros(F.min("changed_at"))
            ).first()
            self._is_new = min_mtime_micros is not None
            # Spark pushes this filter down to the file listing, so older files are never opened.
            modified_since = F.timestamp_micros(F.lit(min_mtime_micros).cast("long"))
            self.rows = self.rows.where(
                F.col("_metadata.file_modification_time") >= modified_since
            )

    def __bool__(self) -> bool:
        return self._is_new

    def mark_loaded(self) -> None:
        """Record these files as loaded, effective when the warehouse next publishes."""
        self._warehouse.replace(self._ledger, self._files)


def split_by_arrival_year(df: DataFrame, arrival_column: str) -> list[DataFrame]:
    """Split ``df`` into one batch per calendar year present in ``arrival_column``, oldest first."""

    def arrived_since(year: int) -> Column:
        return F.col(arrival_column) >= timestamp_literal(f"{year:04d}-01-01")

    years = df.select(F.year(day_of(arrival_column))).distinct().collect()
    return [
        df.where(arrived_since(y) & ~arrived_since(y + 1)) for (y,) in sorted(years)
    ]
