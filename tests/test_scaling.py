"""Test job scalability: skew handling, column pruning and predicate pushdown."""

from pathlib import Path

import pytest

from shopmart.jobs import discover_jobs
from shopmart.plans.sales.cubes import query_star
from shopmart.plans.shop import Shop, in_years
from shopmart.sources.schemas import SHOP_SCHEMAS
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.inspecting import (
    max_task_shuffle_rows,
    get_physical_plan,
    rows_shuffled,
    get_table_scans,
)

JOBS = discover_jobs()
NUM_FILES = 8
# Table -> (ID column, skewed column). Every third row gets the same value in the skewed column.
HOT_KEYS = {
    "order_lines": ("line_id", "order_id"),
    "shop_orders": ("order_id", "customer_id"),
    "shop_events": ("event_id", "visitor_id"),
}
# Lower the thresholds so that Spark plans the sample as it would a large input.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def _write_multi_file_extracts(
    sample_dir: str, output_dir: Path, overrides: dict[str, str]
) -> str:
    with connect_duckdb(sample_dir) as conn:
        for name in SHOP_SCHEMAS:
            relation = conn.view(name)
            if name in overrides:
                relation = relation.project(f"* REPLACE ({overrides[name]})")
            Path(output_dir, f"{name}.parquet").mkdir()
            for part in range(NUM_FILES):
                partition = relation.filter(
                    f"hash({relation.columns[0]}) % {NUM_FILES} = {part}"
                )
                partition.write_parquet(
                    f"{output_dir}/{name}.parquet/part-{part}.parquet"
                )
    return str(output_dir)


def _skewed_key_expr(id_col: str, key_col: str, hot_value: str = "1") -> str:
    return f"if({id_col} % 3 = 0, {hot_value}, {key_col}) AS {key_col}"


@pytest.fixture(scope="module")
def hot_shop(medium_sample, tmp_path_factory) -> str:
    overrides = {name: _skewed_key_expr(*columns) for name, columns in HOT_KEYS.items()}
    return _write_multi_file_extracts(
        medium_sample, tmp_path_factory.mktemp("hot"), overrides
    )


@pytest.fixture(scope="module")
def hot_members(medium_sample, tmp_path_factory) -> str:
    """Skew a third of the rows to one product, customer, phone number or guest (null) account."""
    overrides = {
        "order_lines": _skewed_key_expr("line_id", "product_id"),
        "shop_orders": _skewed_key_expr("order_id", "customer_id"),
        "shop_events": _skewed_key_expr("event_id", "product_id"),
        "stock_movements": _skewed_key_expr("movement_id", "product_id"),
        "shop_customers": _skewed_key_expr("customer_id", "phone", "'1'"),
        # Limit category cardinality so category-by-day results stay smaller than the hot key.
        "shop_products": "category_id % 8 AS category_id",
        "dirty_lines": _skewed_key_expr("record_id", "account_no", "NULL"),
    }
    return _write_multi_file_extracts(
        medium_sample, tmp_path_factory.mktemp("hot-members"), overrides
    )


@pytest.fixture(autouse=True)
def small_salts(monkeypatch):
    monkeypatch.setattr("shopmart.operators.skew.MIN_ROWS_PER_SALT", 100)


@pytest.fixture
def unaided(configure, monkeypatch):
    """Broadcast only fixed-size tables and disable AQE skew join optimization."""
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr("shopmart.operators.joins.BROADCAST_ROWS", 300)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("compare_periods", "order_lines"),
        ("sales_by_tag", "order_lines"),
        ("distribution_approx", "order_lines"),
        ("shipping_backlog", "order_lines"),
        ("forecast_demand", "order_lines"),
        ("category_tree_rollup", "order_lines"),
        ("predict_returns", "order_lines"),
        ("recommend_products", "order_lines"),
        ("query_warehouse", "order_lines"),
        ("query_star", "order_lines"),
        ("find_orphans", "order_lines"),
        ("gross_margin", "order_lines"),
        ("value_stock_fifo", "stock_movements"),
        ("erase_closed_accounts", "shop_orders"),
        ("stream_category_views", "shop_events"),
        ("validate_lines", "dirty_lines"),
        ("load_partner_feed", "feed_records"),
        ("match_customer_accounts", "shop_customers"),
    ],
)
def test_jobs_handle_skewed_dimension_keys_without_aqe_skew_join(
    spark, hot_members, unaided, name, table
):
    [(row_count,)] = (
        connect_duckdb(hot_members).sql(f"SELECT count(*) FROM {table}").fetchall()
    )
    assert (
        max_task_shuffle_rows(spark, lambda: JOBS[name](spark, hot_members))
        < row_count / 4
    )


def test_sales_handle_skewed_order_without_aqe_skew_join(spark, hot_shop, unaided):
    shop = Shop(spark, hot_shop)
    assert (
        max_task_shuffle_rows(spark, shop.sales) < shop.table("order_lines").count() / 4
    )
    assert_matches_sql(query_star(spark, hot_shop), query_star, hot_shop)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("query_star", "order_lines"),
        ("allocate_shipping_fees", "order_lines"),
        ("nightly_refresh", "order_lines"),
        ("refresh_aggregate", "order_lines"),
        ("lookup_as_of", "shop_orders"),
        ("infer_late_customers", "shop_orders"),
        ("time_to_second_order", "shop_orders"),
        ("sessionize", "shop_events"),
        ("search_outcomes", "shop_events"),
    ],
)
def test_hot_keys_are_split_across_tasks(
    spark, hot_shop, configure, monkeypatch, name, table
):
    configure(LARGE_SCALE_SETTINGS)
    monkeypatch.setattr("shopmart.plans.sales.shipping.ROWS_PER_TASK", 1000)
    [(row_count,)] = (
        connect_duckdb(hot_shop).sql(f"SELECT count(*) FROM {table}").fetchall()
    )
    assert (
        max_task_shuffle_rows(spark, lambda: JOBS[name](spark, hot_shop))
        < row_count / 4
    )


def test_report_prunes_unused_columns(spark, small_sample):
    (lines_scan,) = get_table_scans(
        JOBS["sales_kpis"](spark, small_sample), "order_lines"
    )
    assert "gross_amount" in lines_scan
    assert "product_id" not in lines_scan and "shipped_on" not in lines_scan


def test_star_query_pushes_down_filters_and_skips_unused_dimensions(
    spark, small_sample
):
    result = query_star(spark, small_sample, by=["region_name"])
    for orders_scan in get_table_scans(result, "shop_orders") or [""]:
        assert (
            "In(channel" in orders_scan
            and "GreaterThanOrEqual(ordered_at,2024-01-01" in orders_scan
        )
    assert get_table_scans(result, "shop_products") == []


def test_lines_are_filtered_by_year_before_shuffle(spark, medium_sample):
    shop = Shop(spark, medium_sample)
    sales = shop.sales(in_years(2023, 2023))
    assert rows_shuffled(spark, lambda: sales) < shop.table("order_lines").count() / 2


def test_events_are_filtered_before_deduplication(spark, small_sample):
    (events_scan,) = get_table_scans(
        JOBS["drill_across"](spark, small_sample), "shop_events"
    )
    assert "In(event_type" in events_scan
    assert "props" not in events_scan


def test_lines_are_shuffled_once_unless_order_key_is_skewed(
    spark, medium_sample, hot_shop, configure
):
    def count_shuffles(source: str) -> int:
        return get_physical_plan(Shop(spark, source).order_sales()).count(
            "hashpartitioning(order_id"
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders_table_shuffles = 1
    assert count_shuffles(medium_sample) == 1 + orders_table_shuffles
    assert count_shuffles(hot_shop) == 2 + orders_table_shuffles
