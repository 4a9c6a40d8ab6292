"""Tests that compare reports on small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from shopmart.plans.customers.retention import cohort_retention
from shopmart.plans.customers.value import segment_customers
from shopmart.plans.intake.audits import check_extracts
from shopmart.plans.products.affinity import basket_pairs
from shopmart.plans.products.performance import abc_classes
from shopmart.plans.products.pricing import price_index
from shopmart.plans.sales.figures import return_rates, sales_kpis
from tests.comparing import assert_rows
from tests.extracts import line, make_order


@pytest.fixture
def source(deliver):
    """Order lines covering an empty month, a return, a revenue tie, and a product repeated in an order."""
    return deliver(
        shop_countries=[],
        shop_products=[],
        shop_orders=[
            make_order(1, "2024-01-05", customer_id=1),
            make_order(2, "2024-01-31", customer_id=2),
            make_order(3, "2024-03-01", customer_id=1),
            make_order(4, "2024-03-15", customer_id=3),
        ],
        order_lines=[
            line(1, 1, 1, "100", quantity=2, discount_rate=Decimal("0.10")),
            line(2, 1, 2, "50"),
            line(3, 2, 1, "50", is_returned=True),
            line(4, 3, 1, "50"),
            line(5, 3, 1, "50"),
            line(6, 3, 2, "200", quantity=4, discount_rate=Decimal("0.05")),
            line(7, 4, 3, "20"),
        ],
    )


def test_sales_kpis_and_return_rates(spark, source):
    assert_rows(sales_kpis(spark, source), [(2024, None, 4, 3, 125.0, 2.75, 1 / 3)])
    assert_rows(return_rates(spark, source), [(None, 7, 1, 1 / 7, 1 / 11, 0.1)])


def test_abc_classes(spark, source, deliver):
    expected = [
        (1, 240.0, 1, 0.0, "A"),
        (2, 240.0, 2, 0.48, "A"),
        (3, 20.0, 3, 0.96, "C"),
    ]
    assert_rows(abc_classes(spark, source), expected)
    deliver(order_lines=[line(8, 4, 4, "-500")])
    assert_rows(
        abc_classes(spark, source).select("share_before", "abc_class"),
        [(None, "C")] * 4,
    )


def test_customer_segments(spark, source):
    segments_df = segment_customers(spark, source, as_of=date(2024, 3, 16))
    assert_rows(
        segments_df.drop("r_score", "f_score", "m_score"),
        [(1, 15, 2, 430.0, "444"), (2, 45, 1, 50.0, "212"), (3, 1, 1, 20.0, "511")],
    )


def test_cohort_retention_includes_months_without_orders(spark, source):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_rows(
        cohort_retention(spark, source).select(
            "cohort_month", "month_offset", "buyers"
        ),
        [(january, 0, 2), (january, 1, 0), (january, 2, 1), (march, 0, 1)],
    )


def test_basket_pairs(spark, source):
    assert_rows(
        basket_pairs(spark, source, min_orders=2), [(1, 2, 2, 0.5, 2 / 3, 1.0, 4 / 3)]
    )


def test_price_index_ignores_product_mix_shift(spark, deliver):
    source = deliver(
        shop_products=[],
        shop_orders=[make_order(month, f"2024-0{month}-01") for month in (1, 2, 3)],
        order_lines=[
            line(1, 1, 1, "90", quantity=9),
            line(2, 1, 2, "100"),
            line(3, 2, 1, "10"),
            line(4, 2, 2, "900", quantity=9),
            line(5, 3, 1, "11"),
        ],
    )
    index_df = price_index(spark, source).select("order_month", "price_index")
    assert_rows(index_df, [(date(2024, 2, 1), 100.0), (date(2024, 3, 1), 110.0)])


def test_check_extracts_reports_data_quality_violations(spark, deliver):
    country = dict(country_code="XA", country_name="Land")
    source = deliver(
        order_lines=[line(1, 1, 1, "10"), line(1, 1, 1, "10"), line(1, 1, None, "10")],
        shop_orders=[make_order(1, "2024-01-01", order_status=None)],
        shop_countries=[country, country],
    )
    assert_rows(
        check_extracts(spark, source, ["order_lines", "shop_orders", "shop_countries"]),
        [
            ("order_lines", 3, 0, 2, 1, False),
            ("shop_orders", 1, 1, 0, 0, False),
            ("shop_countries", 2, 0, 1, 0, False),
        ],
    )
