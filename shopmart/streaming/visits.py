"""Streaming jobs for visitor sessionization and abandoned cart detection."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.dates import day_of, is_in_dates, timestamp_literal
from shopmart.operators.events import merge_sessions, build_session_fragments
from shopmart.operators.history import replace_groups
from shopmart.operators.joins import broadcast_if_small
from shopmart.operators.ordering import with_next_value
from shopmart.plans.traffic.visits import SESSION_GAP
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse, collect_partition_values
from shopmart.streaming.batches import (
    ALLOWED_LATENESS,
    expand_dates,
    is_late,
    merge_stream,
    read_events,
    filter_new_events,
)

SESSIONS = "sessions"
SESSION_EVENTS = "session_events"
ALERTS = "abandoned_carts"
CART_EVENTS = "cart_events"


def _filter_visitor_events(events: DataFrame, lateness: timedelta) -> DataFrame:
    valid_events = events.where(F.col("visitor_id").isNotNull() & ~is_late(lateness))
    return valid_events.select(
        "event_id", "event_date", "event_at", "event_type", "visitor_id", "product_id"
    )


def _build_session_fragments(events: DataFrame, gap: timedelta) -> DataFrame:
    aggregations = {
        "event_count": F.count("*"),
        "views": F.count_if(F.col("event_type") == "view"),
        "carts": F.count_if(F.col("event_type") == "cart"),
        "purchases": F.count_if(F.col("event_type") == "purchase"),
    }
    return build_session_fragments(events, "visitor_id", "event_at", gap, aggregations)


def _with_end_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_date", day_of("session_end"))


def _extend_sessions(warehouse: Warehouse, events: DataFrame, gap: timedelta) -> None:
    """Merge events into stored sessions within ``gap``, rewriting only affected partitions."""
    fragments = materialize(_build_session_fragments(events, gap))
    since = F.min("session_start") - F.lit(gap)
    until = F.max("session_end") + F.lit(gap)
    min_date, fragment_count = fragments.agg(day_of(since), F.count("*")).first()
    if not fragment_count:
        return
    visitor_bounds = fragments.groupBy("visitor_id").agg(
        since.alias("since"), until.alias("until")
    )
    overlapping = materialize(
        warehouse.read(
            SESSIONS, {day for day in warehouse.partitions(SESSIONS) if day >= min_date}
        )
        .join(broadcast_if_small(visitor_bounds, fragment_count), "visitor_id")
        .where(F.col("session_end") >= F.col("since"))
        .where(F.col("session_start") <= F.col("until"))
        .select(fragments.columns)
    )
    merged = merge_sessions(overlapping.union(fragments), "visitor_id", gap).select(
        fragments.columns
    )
    # A merged session shares its end time with one of its inputs, so their partitions cover it.
    affected_dates = collect_partition_values(
        _with_end_date(overlapping.union(fragments)), "end_date"
    )
    replaced_keys = overlapping.select("visitor_id", "session_start")
    sessions = replace_groups(
        warehouse.read(SESSIONS, affected_dates), replaced_keys, _with_end_date(merged)
    )
    warehouse.replace_partitions(SESSIONS, sessions, affected_dates)


def stream_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    gap: timedelta = SESSION_GAP,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the ``sessions`` table from the event stream and return it.

    Open sessions are included and extended by later micro-batches. An out-of-order event may
    merge two stored sessions into one. Late events are dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = _filter_visitor_events(
        read_events(spark, source_dir, files_per_batch), lateness
    )
    warehouse.declare(
        SESSION_EVENTS, events.select("event_id", "event_date").schema, "event_date"
    )
    warehouse.declare(
        SESSIONS,
        _with_end_date(_build_session_fragments(events, gap)).schema,
        "end_date",
    )

    def merge_batch(batch: DataFrame) -> None:
        new_events = filter_new_events(batch, warehouse, SESSION_EVENTS)
        run_concurrently(
            spark,
            lambda: _extend_sessions(warehouse, new_events, gap),
            lambda: warehouse.append(SESSION_EVENTS, new_events),
        )

    merge_stream(events.drop("product_id"), warehouse, "sessions", merge_batch, every)
    sessions = warehouse.read(SESSIONS).withColumn("converted", F.col("purchases") > 0)
    return sessions.drop("purchases", "end_date")


def _build_cart_alerts(carts: DataFrame, patience: timedelta) -> DataFrame:
    deadline = (F.col("event_at") + F.lit(patience)).alias("abandoned_at")
    return carts.select("event_id", "visitor_id", "product_id", deadline, "event_date")


def abandoned_carts(events: DataFrame, patience: timedelta) -> DataFrame:
    """Return alerts for cart events with no follow-up from the visitor within ``patience``.

    ``events`` must contain only cart and purchase events.
    """
    # Carts sort before purchases on timestamp ties, so a simultaneous purchase prevents an alert.
    order_by = ["event_at", "event_type", "event_id"]
    events_with_next = with_next_value(
        events, "visitor_id", order_by, F.col("event_at"), "next_at"
    )
    idle_time = F.col("next_at") - F.col("event_at")
    is_abandoned = idle_time.isNull() | (idle_time > F.lit(patience))
    return _build_cart_alerts(
        events_with_next.where((F.col("event_type") == "cart") & is_abandoned), patience
    )


def _update_cart_alerts(
    warehouse: Warehouse, patience: timedelta, batch: DataFrame
) -> None:
    """Recompute alerts for dates affected by the batch and for carts that have just timed out."""
    batch = materialize(batch)
    max_event_at = batch.agg(F.max("event_at")).first()[0]
    if max_event_at is None:
        return
    previous_watermark = datetime.fromisoformat(
        warehouse.progress.get("cart_clock", str(max_event_at))
    )
    watermark = str(max(previous_watermark, max_event_at))

    cart_events = batch.where(F.col("event_type").isin("cart", "purchase"))
    new_events = filter_new_events(cart_events, warehouse, CART_EVENTS)
    changed_dates = collect_partition_values(new_events, "event_date") | {
        previous_watermark.date()
    }
    affected_dates = expand_dates(changed_dates, before=patience)
    events = warehouse.read(
        CART_EVENTS, expand_dates(affected_dates, after=patience)
    ).unionByName(new_events)
    alerts = abandoned_carts(events, patience).where(
        is_in_dates("event_date", affected_dates)
        & (F.col("abandoned_at") < timestamp_literal(watermark))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(ALERTS, alerts, affected_dates),
        lambda: warehouse.append(CART_EVENTS, new_events),
    )
    warehouse.progress["cart_clock"] = watermark


def stream_abandoned_carts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    patience: timedelta = timedelta(hours=2),
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the ``abandoned_carts`` table, with one alert per abandoned cart, and return it.

    A cart is abandoned if its visitor has no further cart or purchase event within ``patience``.
    The alert is emitted once the stream's maximum event time passes that deadline, and retracted
    if an out-of-order event shows activity within the timeout. Late events are dropped.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = _filter_visitor_events(
        read_events(spark, source_dir, files_per_batch), lateness
    )
    warehouse.declare(CART_EVENTS, events.schema, "event_date")
    warehouse.declare(ALERTS, _build_cart_alerts(events, patience).schema, "event_date")
    merge_stream(
        events,
        warehouse,
        "carts",
        partial(_update_cart_alerts, warehouse, patience),
        every,
    )
    return warehouse.read(ALERTS).drop("event_date")


JOBS = (stream_sessions, stream_abandoned_carts)
