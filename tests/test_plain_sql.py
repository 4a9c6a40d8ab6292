"""Test each job against its reference SQL, using extracts designed to cover edge cases."""

import pytest

from shopmart.jobs import discover_jobs, get_reference_sql
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SAMPLE_DATA_JOBS = [
    "sales_summary",
    "load_warehouse",
    "load_partner_feed",
    "read_json_orders",
    "query_star",
    "segment_customers",
    "association_rules",
    "stream_sales",
    "promotion_lift",
    "gross_margin",
    "maintain_stock_fact",
    "stock_cover",
    "value_stock_fifo",
]
# Jobs that estimate sizes or persist data before knowing whether the input is empty.
EMPTY_INPUT_JOBS = [
    *SAMPLE_DATA_JOBS,
    "build_date_dimension",
    "calendar_rollup",
    "distinct_rollup",
    "discount_bands",
    "conversion_funnel",
    "diff_snapshots",
    "basket_pairs",
    "load_orders_incrementally",
    "maintain_customer_history",
    "refresh_aggregate",
    "stream_abandoned_carts",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_shop, name):
    assert_matches_sql(JOBS[name](spark, awkward_shop), JOBS[name], awkward_shop)


@pytest.mark.parametrize("name", SAMPLE_DATA_JOBS)
def test_job_matches_sql_on_sample_data(spark, small_sample, name):
    assert_matches_sql(JOBS[name](spark, small_sample), JOBS[name], small_sample)


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_job_matches_sql_on_empty_input(spark, empty_shop, name):
    assert_matches_sql(JOBS[name](spark, empty_shop), JOBS[name], empty_shop)


@pytest.mark.parametrize("name", sorted(set(JOBS) - set(JOBS_WITH_SQL)))
def test_approximate_and_ml_jobs_handle_empty_input(spark, empty_shop, name):
    expected = [("all", None, 0, 0)] if name == "distinct_rollup_approx" else []
    assert JOBS[name](spark, empty_shop).collect() == expected
