"""Test that interrupted, repeated and incremental loads match a single clean run."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopmart.jobs import discover_jobs
from shopmart.plans.intake.partner_feeds import load_partner_feed
from shopmart.plans.intake.staged_lines import validate_lines
from shopmart.plans.loads import nightly
from shopmart.plans.loads.corrections import (
    FACT,
    SUMMARY,
    refresh_aggregate,
    refresh_fact,
)
from shopmart.plans.loads.customers import (
    apply_scd1,
    erase_closed_accounts,
    maintain_customer_history,
)
from shopmart.plans.loads.orders import load_orders_incrementally
from shopmart.plans.loads.star_schema import load_warehouse
from shopmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows
from tests.extracts import make_customer_change, make_correction, line, make_order
from tests.stopping import stopped_at_release


@pytest.fixture
def three_months(deliver):
    return deliver(
        shop_orders=[make_order(month, f"2024-0{month}-15") for month in (1, 2, 3)],
        order_lines=[line(month, month, 1, "10") for month in (1, 2, 3)],
        order_corrections=[],
        customer_changes=[make_customer_change(1, "2024-02-15", "2024-02-15", "TRADE")],
    )


@pytest.mark.parametrize(
    ("name", "release"),
    [
        ("load_warehouse", 1),
        ("load_partner_feed", 1),
        ("load_orders_incrementally", 2),
        ("maintain_customer_history", 2),
        ("maintain_stock_fact", 2),
        ("apply_scd1", 2),
        ("refresh_fact", 3),
        ("refresh_aggregate", 4),
        ("erase_closed_accounts", 1),
        ("nightly_refresh", 3),
    ],
)
def test_load_resumes_after_interruption_and_is_idempotent(
    spark, awkward_shop, warehouse_dir, name, release
):
    job = discover_jobs()[name]
    with stopped_at_release(release):
        job(spark, awkward_shop, warehouse_dir)
    job(spark, awkward_shop, warehouse_dir)
    final_release = Warehouse(spark, warehouse_dir).release

    assert_matches_sql(job(spark, awkward_shop, warehouse_dir), job, awkward_shop)
    assert Warehouse(spark, warehouse_dir).release == final_release


def test_star_schema_has_referential_integrity(spark, awkward_shop, warehouse_dir):
    load_warehouse(spark, awkward_shop, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales = warehouse.read("fact_sales").collect()
    for dimension in ("date", "customer", "product"):
        key_col = f"{dimension}_key"
        dimension_keys = [
            row[key_col] for row in warehouse.read(f"dim_{dimension}").collect()
        ]
        assert len(dimension_keys) == len(set(dimension_keys))
        assert {row[key_col] for row in sales} <= set(dimension_keys)
    failed_rules_df = (
        warehouse.read("rejected_lines").select(F.explode("failed_rules")).distinct()
    )
    assert_rows(failed_rules_df, [("discount_in_range",), ("order_known",)])


def test_late_orders_load_into_month_partition_even_with_tied_load_timestamps(
    spark, deliver, warehouse_dir
):
    noon = datetime(2024, 1, 5, 12)
    source = deliver(shop_orders=[make_order(1, "2024-01-05", loaded_at=noon)])
    load_orders_incrementally(spark, source, warehouse_dir)
    deliver(
        shop_orders=[
            make_order(2, "2024-01-05", loaded_at=noon, header_total=Decimal(7)),
            make_order(3, "2024-01-31", loaded_at=datetime(2025, 1, 1)),
        ]
    )
    audit_df = load_orders_incrementally(spark, source, warehouse_dir)

    january = date(2024, 1, 1)
    assert_rows(
        audit_df, [(2024, january, 2, 0, 7.0, 2), (2025, january, 1, 1, 0.0, 3)]
    )
    loaded_df = Warehouse(spark, warehouse_dir).read("loaded_orders", [january])
    assert_rows(loaded_df.select("order_id"), [(1,), (2,), (3,)])


def test_moved_order_empties_old_partition_without_rewriting_unaffected_partitions(
    spark, three_months, deliver, warehouse_dir
):
    def list_march_files():
        warehouse = Warehouse(spark, warehouse_dir)
        return [
            warehouse.read(table, [date(2024, 3, 1)]).inputFiles()
            for table in (FACT, SUMMARY)
        ]

    refresh_aggregate(spark, three_months, warehouse_dir)
    files_before = list_march_files()
    deliver(order_corrections=[make_correction(1, 1, 1, "2024-02-01")])
    refresh_fact(spark, three_months, warehouse_dir)

    assert_rows(
        refresh_aggregate(spark, three_months, warehouse_dir),
        [
            (date(2024, 2, 1), 1, 2, 2, 2, 15.0, True),
            (date(2024, 3, 1), 1, 1, 1, 1, 10.0, False),
        ],
    )
    assert list_march_files() == files_before


def test_backdated_change_turns_noop_change_into_scd2_version(
    spark, deliver, warehouse_dir
):
    initial_changes = [
        make_customer_change(1, "2023-01-01", "2023-01-01", "A"),
        make_customer_change(2, "2023-06-01", "2023-06-01", "A"),
    ]
    source = deliver(customer_changes=initial_changes)
    assert maintain_customer_history(spark, source, warehouse_dir).count() == 1
    deliver(customer_changes=[make_customer_change(3, "2023-03-01", "2023-12-01", "B")])

    history_df = maintain_customer_history(spark, source, warehouse_dir)
    assert_rows(
        history_df.select("version_no", "segment", "valid_to"),
        [(1, "A", date(2023, 3, 1)), (2, "B", date(2023, 6, 1)), (3, "A", None)],
    )


def test_scd1_includes_accounts_registered_after_first_upsert(
    spark, deliver, warehouse_dir
):
    early_change = make_customer_change(7, "2024-01-01", "2024-01-01", "TRADE")
    source = deliver(shop_customers=[], customer_changes=[early_change])
    apply_scd1(spark, source, warehouse_dir)
    accounts = [
        dict(customer_id=n, customer_name="N", segment="FAMILY") for n in (1, 2)
    ]
    deliver(shop_customers=accounts)
    assert_rows(
        apply_scd1(spark, source, warehouse_dir),
        [(1, "N", "TRADE", None, False, 7), (2, "N", "FAMILY", None, False, None)],
    )


def test_only_accounts_that_stay_closed_are_erased(spark, deliver, warehouse_dir):
    source = deliver(
        shop_customers=[dict(customer_id=n) for n in (1, 2, 3)],
        shop_orders=[
            make_order(n, "2024-01-01", n, buyer_note="by the door") for n in (1, 2)
        ],
        customer_changes=[
            make_customer_change(
                1, "2024-01-01", "2024-01-01", None, customer_id=1, is_deleted=True
            ),
            make_customer_change(
                2, "2024-01-01", "2024-01-01", None, customer_id=2, is_deleted=True
            ),
            make_customer_change(3, "2024-01-01", "2024-01-01", "A", customer_id=2),
        ],
    )
    orders_df = erase_closed_accounts(spark, source, warehouse_dir)
    assert_rows(
        orders_df.select("customer_id", "buyer_note"), [(-1, None), (2, "by the door")]
    )
    accounts_df = Warehouse(spark, warehouse_dir).read("accounts")
    assert_rows(accounts_df.select("customer_id"), [(2,), (3,)])


def test_erasure_writes_no_pii_for_closed_accounts(spark, deliver, warehouse_dir):
    def read_all_parquet_as_text() -> str:
        files = Path(warehouse_dir).rglob("*.parquet")
        return str([pq.ParquetFile(file).read().to_pylist() for file in files])

    # The email addresses and notes are synthetic test data.
    source = deliver(
        shop_customers=[
            dict(customer_id=n, email=f"box{n}@shop.example") for n in (1, 2)
        ],
        shop_orders=[
            make_order(n, f"2024-0{n}-01", n, buyer_note=f"door {n}") for n in (1, 2)
        ],
        customer_changes=[
            make_customer_change(1, "2024-01-01", "2024-01-01", None, is_deleted=True)
        ],
    )
    with stopped_at_release(1):
        erase_closed_accounts(spark, source, warehouse_dir)
    assert read_all_parquet_as_text() == "[]"
    erase_closed_accounts(spark, source, warehouse_dir)
    assert [
        text
        for text in ("box1", "door 1", "box2", "door 2")
        if text in read_all_parquet_as_text()
    ] == [
        "box2",
        "door 2",
    ]

    deliver(
        customer_changes=[
            make_customer_change(
                2, "2024-03-01", "2024-03-01", None, 2, is_deleted=True
            )
        ]
    )
    erase_closed_accounts(spark, source, warehouse_dir)
    unused_dirs = tuple(Warehouse(spark, warehouse_dir).unused_folders())
    for file in Path(warehouse_dir).rglob("*.parquet"):
        rows = str(pq.ParquetFile(file).read().to_pylist())
        assert str(file).startswith(unused_dirs) or not (
            "box2" in rows or "door 2" in rows
        )


def test_new_sales_do_not_rebuild_nightly_history(
    spark, three_months, deliver, warehouse_dir
):
    def refresh_and_list_files(table: str) -> list[str]:
        nightly.nightly_refresh(spark, three_months, warehouse_dir)
        return Warehouse(spark, warehouse_dir).read(table).inputFiles()

    history_files, fact_files = map(
        refresh_and_list_files, (nightly.HISTORY, nightly.FACT)
    )
    deliver(order_lines=[line(9, 1, 1, "10")])
    assert refresh_and_list_files(nightly.HISTORY) == history_files
    assert refresh_and_list_files(nightly.FACT) != fact_files


def test_resumed_refresh_reuses_completed_staging_tables(
    spark, three_months, warehouse_dir
):
    with stopped_at_release(3):
        nightly.nightly_refresh(spark, three_months, warehouse_dir)
    interrupted_snapshot = Warehouse(spark, warehouse_dir)
    assert (
        nightly.FACT not in interrupted_snapshot
        and nightly.HISTORY not in interrupted_snapshot
    )

    nightly.nightly_refresh(spark, three_months, warehouse_dir)
    published_files = Warehouse(spark, warehouse_dir).read(nightly.FACT).inputFiles()
    assert set(published_files) == set(
        interrupted_snapshot.read(nightly.staging_name(nightly.FACT)).inputFiles()
    )


def test_failed_reconciliation_leaves_existing_tables_unchanged(
    spark, three_months, deliver, warehouse_dir, monkeypatch
):
    nightly.nightly_refresh(spark, three_months, warehouse_dir)
    previous_snapshot = Warehouse(spark, warehouse_dir)
    deliver(
        customer_changes=[make_customer_change(2, "2024-01-01", "2024-04-01", "FAMILY")]
    )
    summarize = nightly.summarize
    monkeypatch.setattr(
        nightly, "summarize", lambda df: summarize(df.where("order_id > 1"))
    )
    with pytest.raises(nightly.ReconciliationError):
        nightly.nightly_refresh(spark, three_months, warehouse_dir)

    for table in previous_snapshot:
        assert_rows(
            Warehouse(spark, warehouse_dir).read(table), previous_snapshot.read(table)
        )


def test_partner_files_load_once_and_rejects_preserve_raw_text(
    spark, deliver, tmp_path, warehouse_dir
):
    source = deliver(shop_products=[dict(product_id=8, sku="SK-8")], shop_customers=[])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # All records, including the malformed ones, are synthetic test data.
    valid = "a-1,sk-8,2,1.50,01/02/2024 10:00,"
    invalid = "a-2,sk-9,0,1.50,01/02/2024 10:00,"
    (inbox / "a +1.csv").write_text(
        f'{valid}\r\n{invalid}\r\n{invalid}\r\n"cut off\r\n'
    )
    load_partner_feed(spark, source, warehouse_dir, str(inbox))
    (inbox / "b.csv").write_text("A-1,SK-8,2,1.5,2024-02-01 10:00:00,\n")

    report_df = load_partner_feed(spark, source, warehouse_dir, str(inbox))
    assert_rows(
        report_df, [("a +1.csv", 4, 3, 0, 1, 1, 3.0), ("b.csv", 1, 0, 1, 0, 0, 0.0)]
    )
    assert_rows(
        Warehouse(spark, warehouse_dir).read("partner_rejects").drop("file_name"),
        [
            (invalid, ["product_known", "quantity_positive"], 2),
            ('"cut off', ["well_formed"], 1),
        ],
    )


def test_quarantined_lines_preserve_raw_text(
    spark, awkward_shop, awkward_rows, warehouse_dir
):
    validate_lines(spark, awkward_shop, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staged_by_id = {row["record_id"]: row for row in awkward_rows["dirty_lines"]}
    quarantined = warehouse.read("quarantined_lines").drop("failed_rules").collect()
    assert all(row.asDict() == staged_by_id[row.record_id] for row in quarantined)
    assert len(quarantined) + warehouse.read("accepted_lines").count() == len(
        staged_by_id
    )
