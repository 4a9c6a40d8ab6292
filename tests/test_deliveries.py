"""Test that incremental loads match a full recompute, at a cost proportional to the new data."""

from datetime import date, datetime, timedelta

import pytest

from shopmart.jobs import discover_jobs
from shopmart.sources.upserts import KeyedTable
from shopmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows
from tests.extracts import (
    make_customer_change,
    make_correction,
    make_event,
    make_df,
    line,
    make_order,
)
from tests.inspecting import count_rows_written

JOBS = discover_jobs()
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run_after(spark, deliver, warehouse_dir):
    """Return a helper that appends rows, runs a job, and checks it against a full recompute."""

    def run(job_name: str, **tables):
        source = deliver(**tables)
        result_df = JOBS[job_name](spark, source, warehouse_dir)
        assert_matches_sql(result_df, JOBS[job_name], source)
        return result_df

    return run


@pytest.mark.parametrize(
    ("name", "net"),
    [("refresh_fact", "net_amount"), ("refresh_aggregate", "net_sales")],
)
def test_applies_split_and_out_of_order_correction_batches(run_after, name, net):
    run_after(
        name,
        shop_orders=[make_order(n, "2024-01-15") for n in (1, 2, 3)],
        order_lines=[line(n, n, 1, "1000") for n in (1, 2, 3)],
        order_corrections=[
            make_correction(2, 1, 1, "2024-01-15", is_deleted=True),
            make_correction(2, 2, 2, "2024-01-15", "1"),
        ],
    )
    rest_of_batch = make_correction(2, 4, 2, "2024-02-15", "20")
    superseded, applicable = (
        make_correction(1, n, n, "2024-03-15", "300") for n in (1, 3)
    )
    result_df = run_after(
        name, order_corrections=[rest_of_batch, superseded, applicable]
    )
    assert sorted(row[net] for row in result_df.collect()) == [1, 20, 300]


def test_loads_late_arriving_order_with_earlier_timestamp(run_after):
    run_after(
        "load_orders_incrementally", shop_orders=[make_order(1, "2024-01-05 12:00:00")]
    )
    audit_df = run_after(
        "load_orders_incrementally", shop_orders=[make_order(2, "2024-01-05 11:59:59")]
    )
    assert_rows(audit_df, [(2024, JANUARY, 2, 0, 0.0, 2)])


def test_merges_out_of_order_customer_change(run_after):
    later_change = make_customer_change(2, "2024-02-01", "2024-03-01", "B")
    run_after("maintain_customer_history", customer_changes=[later_change])
    earlier_change = make_customer_change(1, "2024-01-01", "2023-12-31", "A")
    history_df = run_after(
        "maintain_customer_history", customer_changes=[earlier_change, later_change]
    )
    assert_rows(
        history_df.select("segment", "valid_to"), [("A", FEBRUARY), ("B", None)]
    )


def test_future_dated_purchase_does_not_block_live_sales(run_after):
    noon = datetime(2024, 1, 1, 12)
    future_dated_event = make_event(1, "2025-01-01 12:00", "purchase", received_at=noon)
    for purchases in (
        [future_dated_event],
        [make_event(2, "2024-01-01 12:01", "purchase")],
    ):
        run_after("stream_live_sales", shop_events=purchases)
    windows_df = run_after(
        "stream_live_sales", shop_events=[make_event(3, "2024-01-01 12:02", "purchase")]
    )
    assert_rows(windows_df.select("purchases"), [(1,), (2,)])


def test_modified_partner_files_replace_previously_loaded_rows(
    spark, deliver, tmp_path, warehouse_dir
):
    source = deliver(shop_products=[dict(product_id=8, sku="SK-8")], shop_customers=[])
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_load(**files: str):
        for name, orders in files.items():
            records = [f"{order_no},SK-8,1,2,01/02/2024 10:00," for order_no in orders]
            (inbox / name).write_text("\n".join(records))
        return JOBS["load_partner_feed"](spark, source, warehouse_dir, str(inbox))

    write_and_load(b="x")
    report_df = write_and_load(a="x", b="xy ")
    assert_rows(report_df, [("a", 1, 0, 0, 1, 1, 2.0), ("b", 3, 1, 1, 1, 1, 2.0)])
    assert_rows(
        write_and_load(a="z"), [("a", 1, 0, 0, 1, 1, 2.0), ("b", 3, 1, 0, 2, 2, 4.0)]
    )


def _make_row_per_extract(n: int) -> dict[str, dict]:
    ts = str(datetime(2024, 1, 1, 12) + timedelta(days=n % 25, minutes=n))
    return {
        "shop_customers": dict(customer_id=n),
        "shop_products": dict(product_id=n, category_id=n % 3),
        "shop_orders": make_order(n, ts, n % 200),
        "customer_changes": make_customer_change(n, ts[:10], ts, f"S{n}", n % 200),
        "shop_events": make_event(n, ts, "view", n % 200, product_id=n),
    }


@pytest.mark.parametrize(
    "name",
    [
        "apply_scd1",
        "maintain_customer_history",
        "stream_customer_totals",
        "stream_sessions",
        "stream_category_views",
    ],
)
def test_small_incremental_load_writes_few_rows(spark, deliver, warehouse_dir, name):
    initial_rows = [_make_row_per_extract(n) for n in range(400)]
    source = deliver(
        **{table: [rows[table] for rows in initial_rows] for table in initial_rows[0]}
    )
    initial_count = JOBS[name](spark, source, warehouse_dir).count()
    deliver(**{table: [row] for table, row in _make_row_per_extract(400).items()})

    assert (
        0
        < count_rows_written(spark, lambda: JOBS[name](spark, source, warehouse_dir))
        < initial_count / 10
    )
    assert_matches_sql(JOBS[name](spark, source, warehouse_dir), JOBS[name], source)


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    schema = "key int, value int"
    table, expected = KeyedTable(warehouse, "values", ["key"]), []
    table.declare(make_df(spark, schema, []).schema)
    pending_counts = []
    for rows in (
        [(n // 2, n) for n in range(12)],
        [(1, 20), (1, 21)],
        [(1, 30)],
        [(9, 40)],
    ):
        table.upsert(make_df(spark, schema, rows))
        warehouse.publish()
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(table.read(), expected)
        pending_counts.append(warehouse.read("values_recent").count())
    assert pending_counts == [0, 2, 3, 0]
