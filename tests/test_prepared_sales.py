"""Test that prepared sales give the same results as raw extracts, with cheaper query plans."""

import pytest
from pyspark.sql import functions as F

from shopmart.jobs import discover_jobs
from shopmart.plans.loads.prepared import prepare_sales
from shopmart.plans.shop import Shop
from tests.comparing import assert_matches_sql, assert_rows
from tests.extracts import line, make_order
from tests.inspecting import get_physical_plan


@pytest.fixture(scope="module")
def prepared(spark, awkward_shop, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    prepare_sales(spark, awkward_shop, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "view", [Shop.lines, Shop.sales, Shop.order_sales, Shop.orders_with_lines]
)
def test_prepared_view_matches_raw_view_without_shuffle(
    spark, awkward_shop, prepared, view
):
    raw_df = view(Shop(spark, awkward_shop))
    prepared_df = view(Shop(spark, prepared))
    assert prepared_df.dtypes == raw_df.dtypes
    assert "Exchange" not in get_physical_plan(prepared_df)
    assert_rows(prepared_df, raw_df)


@pytest.mark.parametrize("name", ["query_star", "sales_kpis", "abc_classes"])
def test_report_accepts_prepared_directory_as_source(
    spark, awkward_shop, prepared, name
):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, prepared), job, awkward_shop)


def test_year_filter_prunes_month_partitions(spark, prepared):
    plan = get_physical_plan(
        Shop(spark, prepared).sales().where(F.col("order_year") == 2024)
    )
    assert "year(order_month" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_stale_prepared_sales_fall_back_to_raw_extracts(spark, deliver, warehouse_dir):
    source = deliver(
        shop_orders=[make_order(1, "2024-01-01")], order_lines=[line(1, 1, 1, "10")]
    )
    prepare_sales(spark, source, warehouse_dir)
    deliver(order_lines=[line(2, 1, 1, "10")])
    assert_rows(Shop(spark, warehouse_dir).sales().select("line_id"), [(1,), (2,)])
