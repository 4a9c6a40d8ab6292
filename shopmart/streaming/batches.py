"""Helpers to read extracts as streams and merge each micro-batch into a warehouse exactly once."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import day_of, format_duration
from shopmart.operators.joins import broadcast_if_small
from shopmart.operators.olap import drill_across
from shopmart.scratch import materialize
from shopmart.sources.files import Folder
from shopmart.sources.schemas import SCHEMAS
from shopmart.sources.warehouse import Warehouse, collect_partition_values

ALLOWED_LATENESS = timedelta(hours=1)


def read_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the raw extract ``name`` as a file stream with its declared schema."""
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a directory or a glob; a glob also matches a single file.
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}")


def read_events(
    spark: SparkSession, source_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the shop event stream and add the ``event_date`` partition column."""
    events = read_stream(spark, source_dir, "shop_events", files_per_batch)
    return events.withColumn("event_date", day_of("event_at"))


def is_late(lateness: timedelta) -> Column:
    """Flag events that the collector received more than ``lateness`` after their event time."""
    return F.col("received_at") > F.col("event_at") + F.lit(lateness)


def expand_dates(
    dates: Iterable[date],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> set[date]:
    """Return all dates within ``before`` and ``after`` of ``dates``, rounding up to whole days."""
    days_before, days_after = (
        math.ceil(delta / timedelta(days=1)) for delta in (before, after)
    )
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-days_before, days_after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def merge_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge_batch: Callable[[DataFrame], None],
    every: timedelta | None = None,
) -> None:
    """Call ``merge_batch`` on each micro-batch and publish its writes.

    Returns after processing the available files, unless ``every`` sets a trigger interval.

    The batch ID is committed with the tables to make retries idempotent. If the job stops before
    Spark checkpoints a published batch, the replayed batch is detected and skipped.
    """
    progress_key = f"{name}_batch"
    checkpoint_dir = f"{warehouse.path}/_streams/{name}"
    if progress_key in warehouse.progress and not Folder(
        warehouse.spark, checkpoint_dir
    ).children(""):
        raise RuntimeError(
            f"{checkpoint_dir} is missing, so it is unknown which files were taken in"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(progress_key, -1):
            merge_batch(batch)
            warehouse.publish(**{progress_key: batch_id})
        else:
            # Spark commits the state store only if the batch is fully consumed.
            batch.count()

    trigger = (
        {"processingTime": format_duration(every)} if every else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_new_events(
    batch: DataFrame, warehouse: Warehouse, *tables: str
) -> DataFrame:
    """Deduplicate a batch and drop events already stored in any of ``tables``.

    Duplicates share an event date, so scanning only the batch's date partitions detects them
    no matter how late they arrive.
    """
    events = materialize(batch.distinct())
    if not any(map(warehouse.partitions, tables)):
        return events
    counts_by_date = dict(events.groupBy("event_date").count().collect())
    stored_id_dfs = [
        warehouse.read(table, counts_by_date.keys()).select("event_id")
        for table in tables
    ]
    # Broadcast the IDs of a small batch to avoid shuffling the stored events.
    incoming_ids = broadcast_if_small(
        events.select("event_id"), sum(counts_by_date.values())
    )
    duplicate_ids = reduce(DataFrame.union, stored_id_dfs).join(
        incoming_ids, "event_id", "left_semi"
    )
    return materialize(events.join(duplicate_ids, "event_id", "left_anti"))


def add_to_totals(
    warehouse: Warehouse, table: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add ``increments`` to a table of additive measures, rewriting only affected partitions.

    The first entry in ``keys`` must be the table's partition column.
    """
    increments = materialize(increments)
    affected_partitions = collect_partition_values(increments, keys[0])
    totals = drill_across(
        [warehouse.read(table, affected_partitions), increments], keys
    )
    warehouse.replace_partitions(table, totals, affected_partitions)
