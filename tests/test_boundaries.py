"""Test ties, inclusive bounds and null groups against hand-calculated results."""

import json
from datetime import date, timedelta
from itertools import count

from shopmart.plans.customers.retention import (
    cohort_value,
    distinct_rollup_approx,
    time_to_second_order,
)
from shopmart.plans.sales.trends import order_volume_anomalies, price_volume_bridge
from shopmart.plans.traffic.searches import search_outcomes
from shopmart.plans.traffic.visitors import detect_crawlers, stitch_visitors
from shopmart.plans.traffic.visits import conversion_funnel, purchase_attribution
from tests.comparing import assert_rows
from tests.extracts import make_event, line, make_order


def test_funnel_steps_are_strictly_ordered_and_within_a_day_of_first_view(
    spark, deliver
):
    steps = {
        1: [("01 10:00", "view"), ("01 10:01", "cart"), ("01 10:02", "checkout")],
        2: [("01 10:00", "view"), ("01 10:00", "cart")],
        3: [("01 10:00", "view"), ("02 09:00", "view"), ("02 10:00:00.000001", "cart")],
        4: [("01 10:00", "view"), ("01 10:01", "checkout"), ("01 10:02", "cart")],
        None: [("01 10:00", "view")],
    }
    ids = count(1)
    events = [
        make_event(next(ids), f"2024-01-{ts}", event_type, visitor_id)
        for visitor_id in steps
        for ts, event_type in steps[visitor_id]
    ]
    source = deliver(
        shop_events=[*events, make_event(0, "2024-01-02 10:00", "purchase")]
    )
    assert_rows(
        conversion_funnel(spark, source),
        [
            (1, "view", 4, 1.0, None),
            (2, "cart", 2, 0.5, 0.5),
            (3, "checkout", 1, 0.25, 0.5),
            (4, "purchase", 1, 0.25, 1.0),
        ],
    )


def test_attribution_window_is_inclusive_and_breaks_ties_by_event_id(spark, deliver):
    def make_touchpoint(event_id, ts, campaign, event_type="view", visitor_id=1):
        return make_event(
            event_id,
            ts,
            event_type,
            visitor_id,
            props=json.dumps({"campaign": campaign}),
        )

    events = [
        make_touchpoint(1, "2024-01-01 09:59:59.999999", "too early"),
        make_touchpoint(3, "2024-01-01 10:00", "second"),
        *[make_touchpoint(2, "2024-01-01 10:00", "first")] * 2,
        make_touchpoint(4, "2024-01-02", ""),
        make_touchpoint(5, "2024-01-02", 7),
        make_touchpoint(6, "2024-01-08 10:00", "its own", "purchase"),
        make_touchpoint(7, "2024-01-08 10:00", "last"),
        make_touchpoint(8, "2024-01-08 10:00:00.000001", "too late"),
        make_touchpoint(9, "2024-01-08 10:00", "nobody's", "purchase", visitor_id=None),
    ]
    assert_rows(
        purchase_attribution(spark, deliver(shop_events=events)),
        [(6, None, 4, "first", "last"), (9, None, 0, None, None)],
    )


def test_price_volume_bridge_decomposes_sales_change_into_four_effects(spark, deliver):
    source = deliver(
        shop_products=[dict(product_id=n, category_id=5) for n in (1, 2, 3)],
        shop_orders=[
            make_order(0, "2022-12-31 23:59:59.999999"),
            make_order(1, "2023-01-01"),
            make_order(2, "2024-12-31 23:59:59.999999"),
            make_order(3, "2025-01-01"),
        ],
        order_lines=[
            *[line(n, n, 1, "999") for n in (0, 3)],
            line(1, 1, 1, "20", quantity=2),
            line(2, 2, 1, "36", quantity=3),
            line(4, 2, 1, "-12", quantity=-1),
            line(5, 1, 2, "7"),
            line(6, 2, 3, "9"),
            line(7, 1, None, "10", quantity=3),
            line(8, 2, None, "20", quantity=6),
        ],
    )
    assert_rows(
        price_volume_bridge(spark, source),
        [
            (5, 27.0, 45.0, 10.0, 6.0, 9.0, -7.0),
            (None, 10.0, 20.0, 10.0, 0.0, 0.0, 0.0),
        ],
    )


def test_customers_are_at_risk_up_to_their_last_observed_day(spark, deliver):
    orders = [
        make_order(1, "2024-01-01 10:00", 1),
        make_order(2, "2024-01-01 10:00", 1, channel="app"),
        make_order(3, "2024-01-01 23:59", 2),
        make_order(4, "2024-01-03 00:01", 2),
        make_order(5, "2024-01-08", 3),
        make_order(6, "2024-01-09", 4),
        make_order(7, "2024-01-10", None),
    ]
    assert_rows(
        time_to_second_order(spark, deliver(shop_orders=orders)),
        [(None, 0, 4, 1, 0.75), (None, 2, 2, 1, 0.375)],
    )


def test_anomaly_requires_deviation_of_three_orders_and_three_stddevs(spark, deliver):
    weekly_counts = {
        "web": [1] * 8 + [4],
        "app": [1] * 8 + [3],
        "phone": [0, 2] * 4 + [4],
        None: [3] * 8,
    }
    ids, start = count(), date(2024, 1, 1)
    orders = [
        make_order(next(ids), str(start + timedelta(weeks=week)), channel=channel)
        for channel, counts in weekly_counts.items()
        for week, order_count in enumerate(counts)
        for _ in range(order_count)
    ]
    day = date(2024, 2, 26)
    assert_rows(
        order_volume_anomalies(spark, deliver(shop_orders=orders)),
        [
            ("web", day, 4, 1.0, 0.0, "high"),
            ("app", day, 3, 1.0, 0.0, "none"),
            ("phone", day, 4, 1.0, (8 / 7) ** 0.5, "none"),
            (None, day, 0, 3.0, 0.0, "low"),
        ],
    )


def test_rollup_returns_grand_total_row_for_guest_only_orders(spark, deliver):
    source = deliver(shop_orders=[make_order(1, "2024-01-01", None)])
    assert_rows(distinct_rollup_approx(spark, source), [("all", None, 0, 0)])


def test_search_outcome_uses_next_event_within_30_minutes(spark, deliver):
    def make_search(event_id, time_of_day, term):
        return make_event(
            event_id,
            f"2024-01-01 {time_of_day}",
            "search",
            props=json.dumps({"q": term}),
        )

    events = [
        make_search(1, "10:00", " Oak"),
        make_search(2, "10:00", "oak"),
        make_event(3, "2024-01-01 10:30", "view"),
        make_search(4, "11:00", "elm"),
        make_event(5, "2024-01-01 11:30:01", "view"),
    ]
    assert_rows(
        search_outcomes(spark, deliver(shop_events=events)),
        [("oak", 2, 1, 1, 0, 0.5), ("elm", 1, 0, 0, 1, 0.0)],
    )


def test_stitching_uses_latest_customer_and_crawler_threshold_is_inclusive(
    spark, deliver
):
    source = deliver(
        shop_events=[
            make_event(1, "2024-01-01 10:00", "view", customer_id=8),
            make_event(2, "2024-01-01 10:00", "view", customer_id=7),
            make_event(3, "2024-01-01 11:00", "view"),
            make_event(4, "2024-01-01 23:59", "view", visitor_id=2),
            make_event(5, "2024-01-02 00:00", "view", visitor_id=2),
        ]
    )
    assert_rows(stitch_visitors(spark, source), [(1, 7, True, 2, 1)])
    assert_rows(detect_crawlers(spark, source, daily_hours=2), [(1, 3, 1, 2, 3)])


def test_cohort_value_carries_forward_through_month_without_orders(spark, deliver):
    source = deliver(
        shop_orders=[
            make_order(1, "2024-01-31"),
            make_order(2, "2024-01-01", 2),
            make_order(3, "2024-03-01"),
        ],
        order_lines=[line(1, 1, 1, "10"), line(2, 2, 1, "30"), line(3, 3, 1, "20")],
    )
    assert [row[-1] for row in sorted(cohort_value(spark, source).collect())] == [
        20,
        20,
        30,
    ]
