"""Test that task count, not task size, grows with the input despite few configured partitions."""

from pathlib import Path

import pytest

from shopmart.jobs import discover_jobs, get_reference_sql
from shopmart.operators.partitioning import TASK_ROWS, estimate_partition_count
from shopmart.plans.learning.returns import TRACK_RECORDS
from shopmart.plans.shop import Shop
from shopmart.sources.schemas import SHOP_SCHEMAS
from shopmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb
from tests.inspecting import max_task_shuffle_rows, max_writer_task_shuffle_rows

JOBS = discover_jobs()


def _write_modified_extracts(
    sample_dir: str, output_dir: Path, overrides: dict[str, str]
) -> str:
    with connect_duckdb(sample_dir) as conn:
        for name in SHOP_SCHEMAS:
            relation = conn.view(name)
            if name in overrides:
                relation = relation.project(f"* REPLACE ({overrides[name]})")
            relation.write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def few_groups(medium_sample, tmp_path_factory) -> str:
    """Reduce cardinality to mimic a large shop, with many lines per product, customer and day."""
    overrides = {
        "order_lines": "product_id % 128 + 1 AS product_id, NULL::DATE AS shipped_on",
        "shop_orders": """customer_id % 128 + 1 AS customer_id,
            TIMESTAMP '2024-05-01' + INTERVAL (order_id % 4) MONTH AS ordered_at""",
    }
    return _write_modified_extracts(
        medium_sample, tmp_path_factory.mktemp("few-groups"), overrides
    )


@pytest.fixture(scope="module")
def long_tail(medium_sample, tmp_path_factory) -> str:
    """Skew a third of the rows to one product and one customer, and give the rest unique keys."""
    overrides = {
        "order_lines": """if(line_id % 3 = 0, 1, line_id) AS product_id,
            (10 * quantity)::DECIMAL(18,2) AS gross_amount, 0::DECIMAL(4,2) AS discount_rate""",
        "shop_orders": """if(order_id % 3 = 0, 1, order_id) AS customer_id,
            TIMESTAMP '2023-01-01' + INTERVAL (order_id % 20) MONTH AS ordered_at""",
    }
    return _write_modified_extracts(
        medium_sample, tmp_path_factory.mktemp("long-tail"), overrides
    )


@pytest.fixture
def small_salts(monkeypatch):
    monkeypatch.setattr("shopmart.operators.skew.MIN_ROWS_PER_SALT", 100)


@pytest.fixture
def small_tasks(configure, many_tasks, monkeypatch):
    """Lower the thresholds so that the sample is far too large for two shuffle partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("shopmart.operators.partitioning.TASK_ROWS", 2500)
    monkeypatch.setattr("shopmart.operators.joins.BROADCAST_ROWS", 100)


def test_partition_count_scales_with_row_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    sizes = [None, 0, TASK_ROWS, TASK_ROWS + 1, 600 * TASK_ROWS]
    assert [estimate_partition_count(spark, size) for size in sizes] == [
        None,
        None,
        None,
        2,
        600,
    ]


def test_star_query_joins_limit_rows_per_task(spark, few_groups, small_tasks):
    max_task_rows = max_task_shuffle_rows(
        spark, lambda: JOBS["query_star"](spark, few_groups, by=["region_name"])
    )
    assert max_task_rows < Shop(spark, few_groups).table("order_lines").count() / 3


@pytest.mark.parametrize(
    ("name", "shop"),
    [
        ("sales_by_tag", "medium_sample"),
        ("drill_across", "medium_sample"),
        ("gross_margin", "medium_sample"),
        ("predict_returns", "few_groups"),
        ("price_realization", "medium_sample"),
        ("load_warehouse", "medium_sample"),
        ("query_warehouse", "medium_sample"),
        ("price_index", "medium_sample"),
        ("refresh_aggregate", "medium_sample"),
        ("refresh_fact", "medium_sample"),
        ("running_totals", "medium_sample"),
        ("shipping_backlog", "few_groups"),
        ("price_volume_bridge", "few_groups"),
        ("prepare_sales", "medium_sample"),
        ("top_products", "few_groups"),
        ("compare_periods", "few_groups"),
        ("allocate_shipping_fees", "medium_sample"),
        ("basket_pairs", "medium_sample"),
        ("promotion_lift", "medium_sample"),
    ],
)
def test_jobs_limit_shuffle_rows_per_task(spark, request, small_tasks, name, shop):
    job = JOBS[name]
    source = request.getfixturevalue(shop)
    results = []

    def run_job():
        results.append(job(spark, source))
        return results[0]

    assert (
        max_task_shuffle_rows(spark, run_job)
        < Shop(spark, source).table("order_lines").count() / 3
    )
    if get_reference_sql(job):
        assert_matches_sql(results[0], job, source)


def test_partitioned_pair_counts_match_sql(
    spark, medium_sample, small_tasks, monkeypatch
):
    monkeypatch.setattr("shopmart.operators.baskets.TASK_ROWS", 5)
    job = JOBS["basket_pairs"]
    assert_matches_sql(job(spark, medium_sample), job, medium_sample)


def test_high_cardinality_return_history_is_split_across_tasks(
    spark, long_tail, warehouse_dir, small_tasks, small_salts
):
    job = JOBS["predict_returns"]
    max_task_rows = max_writer_task_shuffle_rows(
        spark, lambda: job(spark, long_tail, warehouse_dir)
    )
    assert max_task_rows < Shop(spark, long_tail).row_count("order_lines") / 4
    with connect_duckdb(long_tail) as conn:
        expected = conn.sql("""
            SELECT kind, [category_id, product_id, customer_id][kind + 1],
                count(*), count(*) FILTER (is_returned)
            FROM (SELECT DISTINCT * FROM order_lines)
            JOIN shop_orders USING (order_id)
            LEFT JOIN shop_products USING (product_id)
            CROSS JOIN range(3) AS kinds (kind)
            WHERE ordered_at < DATE '2024-07-01' AND is_returned IS NOT NULL
            GROUP BY ALL""").fetchall()
    return_history = Warehouse(spark, warehouse_dir).read(TRACK_RECORDS)
    assert_rows(return_history.select("kind", "key", "lines", "returns"), expected)


def test_star_query_distinct_counts_are_split_across_tasks(
    spark, long_tail, small_tasks, small_salts
):
    job = JOBS["query_star"]
    max_task_rows = max_task_shuffle_rows(
        spark, lambda: job(spark, long_tail, by=["quantity"], where={})
    )
    assert max_task_rows < Shop(spark, long_tail).row_count("order_lines") / 3
    assert_matches_sql(job(spark, long_tail), job, long_tail)


@pytest.mark.parametrize(
    ("by", "measures", "where"),
    [
        (
            ["quantity"],
            ["units", "buyers", "line_count", "order_count", "returned_lines"],
            {},
        ),
        (["customer_id"], ["buyers"], {}),
        (
            [],
            ["order_count", "line_count", "returned_lines", "gross_sales"],
            {"quantity": 10**6},
        ),
    ],
)
def test_partitioned_star_query_matches_single_aggregation(
    spark, awkward_shop, configure, monkeypatch, by, measures, where
):
    def run_query():
        return JOBS["query_star"](spark, awkward_shop, by, measures, where, having=None)

    configure({"spark.sql.shuffle.partitions": "2"})
    expected = run_query()
    line_count = Shop(spark, awkward_shop).row_count("order_lines")
    monkeypatch.setattr("shopmart.operators.partitioning.TASK_ROWS", line_count // 4)
    monkeypatch.setattr("shopmart.operators.skew.MIN_ROWS_PER_SALT", 5)
    partitioned = run_query()
    assert partitioned.schema == expected.schema
    assert_rows(partitioned, expected)


def test_shipping_backlog_avoids_grouping_by_date_pair(
    spark, medium_sample, tmp_path, small_tasks
):
    overrides = {
        "order_lines": """product_id % 128 + 1 AS product_id,
            DATE '2024-04-01' + (hash(line_id) % 200)::INT AS shipped_on""",
        "shop_orders": "TIMESTAMP '2024-01-01' + INTERVAL (order_id % 100) DAY AS ordered_at",
        "shop_products": "product_id % 2 AS category_id",
    }
    job = JOBS["shipping_backlog"]
    source = _write_modified_extracts(medium_sample, tmp_path, overrides)
    max_task_rows = max_task_shuffle_rows(spark, lambda: job(spark, source))
    assert max_task_rows < Shop(spark, source).row_count("order_lines") / 4
    assert_matches_sql(job(spark, source), job, source)


@pytest.mark.parametrize("name", ["price_volume_bridge", "top_products"])
def test_high_cardinality_product_totals_are_split_across_tasks(
    spark, long_tail, medium_sample, small_tasks, small_salts, name
):
    job = JOBS[name]
    max_task_rows = max_writer_task_shuffle_rows(spark, lambda: job(spark, long_tail))
    assert max_task_rows < Shop(spark, long_tail).row_count("order_lines") / 4
    for source in (long_tail, medium_sample):
        assert_matches_sql(job(spark, source), job, source)


@pytest.mark.parametrize("order_id", ["line_id", "if(line_id % 8 = 0, 1, order_id)"])
def test_fee_allocation_is_split_across_tasks_for_small_and_skewed_orders(
    spark, medium_sample, tmp_path, small_tasks, small_salts, monkeypatch, order_id
):
    monkeypatch.setattr("shopmart.plans.sales.shipping.ROWS_PER_TASK", 2000)
    source = _write_modified_extracts(
        medium_sample, tmp_path, {"order_lines": f"{order_id} AS order_id"}
    )
    job = JOBS["allocate_shipping_fees"]
    max_task_rows = max_task_shuffle_rows(spark, lambda: job(spark, source))
    assert max_task_rows < Shop(spark, source).row_count("order_lines") / 4
    assert_matches_sql(job(spark, source), job, source)
