"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shopmart.jobs import discover_jobs
from shopmart.sources.warehouse import Warehouse
from shopmart.streaming.batches import merge_stream, read_stream
from shopmart.streaming.live import stream_live_sales
from shopmart.streaming.matching import stream_purchase_matching
from shopmart.streaming.totals import stream_sales
from shopmart.streaming.visits import stream_abandoned_carts, stream_sessions
from tests.comparing import assert_matches_sql, assert_rows
from tests.extracts import make_event, make_order
from tests.stopping import stopped_at_release


@pytest.mark.parametrize(
    ("name", "published"),
    [
        ("stream_sales", True),
        ("stream_live_sales", False),
        ("stream_event_load", False),
        ("stream_sessions", False),
        ("stream_category_views", True),
        ("stream_purchase_matching", False),
        ("stream_abandoned_carts", True),
        ("stream_customer_totals", True),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_restart(
    spark, deliver, awkward_rows, warehouse_dir, name, published
):
    source = deliver(shop_products=awkward_rows["shop_products"])
    for part in range(3):
        deliver(
            **{
                table: awkward_rows[table][part::3]
                for table in ("shop_events", "shop_orders")
            }
        )
    job = discover_jobs()[name]
    with stopped_at_release(2, published):
        job(spark, source, warehouse_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, source, warehouse_dir, files_per_batch=1), job, source
    )
    # Advancing the watermark triggers an extra, empty micro-batch.
    assert Warehouse(spark, warehouse_dir).release in (
        {3, 4} if "live" in name else {3}
    )


def test_processing_time_trigger_keeps_ingesting_new_files(
    spark, deliver, warehouse_dir
):
    source = deliver(shop_events=[make_event(1, "2024-01-01 10:00", "view")])

    def write_next_event(batch):
        deliver(
            shop_events=[
                make_event(batch.first().event_id + 1, "2024-01-01 10:00", "view")
            ]
        )

    stream = read_stream(spark, source, "shop_events")
    warehouse = Warehouse(spark, warehouse_dir)
    with stopped_at_release(3, published=True):
        merge_stream(
            stream, warehouse, "views", write_next_event, every=timedelta(seconds=0.1)
        )
    assert warehouse.progress == {"views_batch": 2}


def test_raises_when_existing_warehouse_has_no_stream_checkpoint(
    spark, deliver, warehouse_dir
):
    Warehouse(spark, warehouse_dir).publish(sales_batch=0)
    with pytest.raises(RuntimeError, match="is missing"):
        stream_sales(spark, deliver(shop_events=[]), warehouse_dir)


def test_abandoned_carts_handle_extreme_event_timestamps(spark, deliver):
    events = [
        make_event(1, "0001-01-01 00:30", "cart"),
        make_event(2, "9999-12-31 10:00", "cart"),
    ]
    alerts = stream_abandoned_carts(spark, deliver(shop_events=events))
    assert_rows(alerts.select("event_id"), [(1,)])


def test_late_purchases_are_quarantined_exactly_once(spark, deliver, warehouse_dir):
    at_threshold = make_event(
        1, "2024-01-01 10:00", "purchase", received_at=datetime(2024, 1, 1, 11)
    )
    late_event = make_event(
        2, "2024-01-01 10:00", "purchase", received_at=datetime(2024, 1, 1, 11, 0, 1)
    )
    deliver(shop_events=[at_threshold, late_event])
    source = deliver(shop_events=[late_event, at_threshold])
    hourly_sales = stream_sales(spark, source, warehouse_dir, files_per_batch=1)
    assert_rows(
        hourly_sales, [(datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11), 1, 0.0)]
    )
    assert_rows(
        Warehouse(spark, warehouse_dir).read("late_purchases").select("event_id"),
        [(2,)],
    )


def test_late_event_merges_sessions_across_midnight(spark, deliver, warehouse_dir):
    events = [
        make_event(1, "2024-01-01 23:20", "view"),
        make_event(2, "2024-01-02 00:20", "purchase"),
    ]
    source = deliver(shop_events=events)
    assert stream_sessions(spark, source, warehouse_dir).count() == 2
    deliver(shop_events=[make_event(3, "2024-01-01 23:50", "cart")])
    assert_rows(
        stream_sessions(spark, source, warehouse_dir),
        [(1, datetime(2024, 1, 1, 23, 20), datetime(2024, 1, 2, 0, 20), 3, 1, 1, True)],
    )


def test_cart_alert_fires_after_deadline_and_is_retracted_by_late_purchase(
    spark, deliver, warehouse_dir
):
    def ingest_and_get_alert_ids(*events):
        alerts = stream_abandoned_carts(
            spark, deliver(shop_events=list(events)), warehouse_dir
        )
        return [row.event_id for row in alerts.collect()]

    cart = make_event(1, "2024-01-01 23:00", "cart")
    at_deadline = make_event(2, "2024-01-02 01:00", "view")
    assert ingest_and_get_alert_ids(cart, at_deadline) == []
    assert ingest_and_get_alert_ids(
        make_event(3, "2024-01-09 12:00", "view", visitor_id=2)
    ) == [1]
    assert ingest_and_get_alert_ids(make_event(4, "2024-01-02 01:00", "purchase")) == []


def test_purchase_matches_late_arriving_order(spark, deliver, warehouse_dir):
    purchase = make_event(
        1, "2024-02-01 00:05", "purchase", order_id=9, amount=Decimal(5)
    )
    source = deliver(shop_events=[purchase], shop_orders=[])
    assert (
        stream_purchase_matching(spark, source, warehouse_dir).first().outcome
        == "unmatched"
    )
    deliver(shop_orders=[make_order(9, "2024-01-31 23:55", header_total=Decimal(5))])
    assert_rows(
        stream_purchase_matching(spark, source, warehouse_dir),
        [(1, 9, 5, 5, "matched")],
    )


def test_live_sales_recover_on_restart_and_deduplicate_events_behind_watermark(
    spark, deliver, warehouse_dir
):
    def ingest_events(*events):
        source = deliver(shop_events=list(events))
        return stream_live_sales(spark, source, warehouse_dir, delay=timedelta(hours=1))

    first_event = make_event(1, "2024-03-10 02:30", "purchase")
    with stopped_at_release(1, published=True):
        ingest_events(first_event)
    ingest_events(first_event)
    late_event = make_event(3, "2024-03-01", "purchase")
    next_day_event = make_event(4, "2024-03-11", "purchase")
    ingest_events(
        make_event(2, "2024-03-10 02:31", "purchase"),
        next_day_event,
        late_event,
        late_event,
    )
    assert_rows(
        ingest_events(first_event, late_event).select("window_start", "purchases"),
        [
            (datetime(2024, 3, 1), 1),
            (datetime(2024, 3, 10, 2, 30), 2),
            (datetime(2024, 3, 11), 1),
        ],
    )
