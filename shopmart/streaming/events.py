"""Streaming ingestion of raw events into the event fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.records import extract_json_fields
from shopmart.sources.warehouse import Warehouse
from shopmart.streaming.batches import merge_stream, read_events, filter_new_events

FACT = "fact_events"
QUARANTINE = "quarantined_events"
_PROPS_FIELDS = ("device", "campaign", "search_text")


def parse_props(events: DataFrame) -> DataFrame:
    """Parse the JSON payload into columns. Only ``quarantined`` events keep their raw ``props``."""
    payload = extract_json_fields("props", ["device", "campaign", "q"])
    is_malformed = F.col("props").isNotNull() & F.col("payload").isNull()
    columns = {
        "device": F.col("payload.device"),
        "campaign": F.col("payload.campaign"),
        "search_text": F.col("payload.q"),
        "quarantined": is_malformed,
        "props": F.when(is_malformed, F.col("props")),
    }
    return events.withColumn("payload", payload).withColumns(columns).drop("payload")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.where(~F.col("quarantined")).drop("props", "quarantined")


def _filter_quarantined_events(events: DataFrame) -> DataFrame:
    return events.where("quarantined").drop(*_PROPS_FIELDS, "quarantined")


def stream_event_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Load each event exactly once, with its JSON payload parsed, and return all stored events.

    Valid events go to ``fact_events``. Events whose payload is not a JSON object go to
    ``quarantined_events`` with the raw payload.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = parse_props(read_events(spark, source_dir, files_per_batch))
    warehouse.declare(FACT, _filter_valid_events(events).schema, "event_date")
    warehouse.declare(
        QUARANTINE, _filter_quarantined_events(events).schema, "event_date"
    )

    def merge_batch(batch: DataFrame) -> None:
        new_events = filter_new_events(batch, warehouse, FACT, QUARANTINE)
        run_concurrently(
            spark,
            lambda: warehouse.append(FACT, _filter_valid_events(new_events)),
            lambda: warehouse.append(
                QUARANTINE, _filter_quarantined_events(new_events)
            ),
        )

    merge_stream(events, warehouse, "event_load", merge_batch, every)
    valid_events = warehouse.read(FACT).withColumn("quarantined", F.lit(False))
    quarantined_events = warehouse.read(QUARANTINE).withColumn(
        "quarantined", F.lit(True)
    )
    return valid_events.unionByName(
        quarantined_events, allowMissingColumns=True
    ).select(
        "event_id",
        "event_date",
        "event_type",
        "visitor_id",
        *_PROPS_FIELDS,
        "quarantined"
    )


JOBS = (stream_event_load,)
