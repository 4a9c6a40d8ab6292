"""Test that approximate jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shopmart.plans.customers.retention import distinct_rollup_approx
from shopmart.plans.customers.value import rfm_scores_approx
from shopmart.plans.sales.figures import distribution_approx
from shopmart.plans.traffic.searches import frequent_searches_approx
from tests.comparing import assert_rows, connect_duckdb
from tests.extracts import make_event


@pytest.fixture(params=["medium_sample", "awkward_shop"])
def source(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT category_id,
            list_sort(list((gross_amount * (1 - coalesce(discount_rate, 0)))::DOUBLE))
        FROM (SELECT DISTINCT * FROM order_lines) LEFT JOIN shop_products USING (product_id)
        GROUP BY ALL""")
    amounts_by_category = dict(exact.fetchall())
    rows = distribution_approx(spark, source).collect()
    assert len(rows) == len(amounts_by_category)
    for row in rows:
        amounts = amounts_by_category[row.category_id]
        assert (row.line_count, row.min_net, row.max_net) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts)


def test_distinct_buyer_estimates_are_within_tolerance_in_every_period(spark, source):
    exact = connect_duckdb(source).sql("""
        SELECT kind,
            if(kind = 'all', NULL, date_trunc(replace(kind, 'all', 'day'), ordered_at))::DATE,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS kind FROM shop_orders)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL""")
    counts_by_period = {
        (grain, start): counts for grain, start, *counts in exact.fetchall()
    }
    rows = distinct_rollup_approx(spark, source).collect()
    assert len(rows) == len(counts_by_period)
    for row in rows:
        order_count, buyer_count = counts_by_period[row.period_kind, row.period_start]
        assert row.order_count == order_count
        assert abs(row.buyers - buyer_count) <= max(2, 0.05 * buyer_count)


def test_approximate_rfm_scores_match_quintiles(spark, source):
    rows = rfm_scores_approx(spark, source).collect()
    quintile_getters = {
        "recency_days": lambda row: 5 - row.r_score,
        "frequency": lambda row: row.f_score - 1,
        "monetary": lambda row: row.m_score - 1,
    }
    for measure, get_quintile in quintile_getters.items():
        values = sorted(row[measure] for row in rows)
        assert len({(row[measure], get_quintile(row)) for row in rows}) == len(
            set(values)
        )
        for row in rows:
            share_below = bisect_left(values, row[measure]) / len(values)
            assert (
                get_quintile(row) / 5 - 0.01
                <= share_below
                <= (get_quintile(row) + 1) / 5 + 0.01
            )


def test_searches_ignore_case_whitespace_duplicates_and_malformed_payloads(
    spark, awkward_shop, awkward_rows
):
    search_ids = {
        row["event_id"]
        for row in awkward_rows["shop_events"]
        if row["event_type"] == "search" and "été" in (row["props"] or "").lower()
    }
    assert_rows(
        frequent_searches_approx(spark, awkward_shop), [("été", *[len(search_ids)] * 2)]
    )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, deliver):
    counts = Counter({"lamp": 20_000, "rug": 300, "tray": 239})
    counts.update(f"rare {n}" for n in range(60_000 - counts.total()))
    searches = [
        make_event(n, "2024-01-01", "search", props=f'{{"q":"{term}"}}')
        for n, term in enumerate(counts.elements())
    ]
    rows = frequent_searches_approx(spark, deliver(shop_events=searches)).collect()
    assert {row.term for row in rows} == {"lamp", "rug"}
    assert all(abs(row.searches - counts[row.term]) <= 60 for row in rows)
    assert {row.total_searches for row in rows} == {60_000}
