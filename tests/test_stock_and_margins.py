"""Test stock levels, valuation and margins on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

from shopmart.plans.inventory.stock import maintain_stock_fact, stock_cover
from shopmart.plans.inventory.valuation import value_stock_fifo
from shopmart.plans.products.margins import gross_margin, promotion_lift
from tests.comparing import assert_rows
from tests.extracts import line, make_order


def month(number: int) -> date:
    return date(2024, number, 1)


def make_movement(
    movement_id, moved_on, quantity, movement_type="shipment", cost=None, product_id=1
) -> dict:
    day = date.fromisoformat(f"2024-{moved_on}")
    row = dict(
        movement_id=movement_id, product_id=product_id, moved_on=day, booked_on=day
    )
    return dict(
        row,
        movement_type=movement_type,
        quantity=quantity,
        unit_cost=cost and Decimal(cost),
    )


def test_late_arriving_movement_restates_its_month_and_later_months(
    spark, deliver, warehouse_dir
):
    source = deliver(
        stock_movements=[make_movement(1, "04-16", 10), make_movement(2, "06-01", -8)]
    )
    maintain_stock_fact(spark, source, warehouse_dir)
    deliver(
        stock_movements=[make_movement(3, "04-21", -3), make_movement(1, "04-16", 10)]
    )
    assert_rows(
        maintain_stock_fact(spark, source, warehouse_dir),
        [
            (1, month(4), 0, 10, 3, 7, 4.0, 0.75),
            (1, month(5), 7, 0, 0, 7, 7.0, 0.0),
            (1, month(6), 7, 0, 8, -1, -1.0, None),
        ],
    )


def test_fifo_consumes_oldest_lots_and_returns_reverse_latest_consumption(
    spark, deliver
):
    movements = [
        make_movement(2, "01-01", 5, "receipt", "3"),
        make_movement(1, "01-01", 5, "receipt", "2"),
        make_movement(3, "01-02", 1, "receipt", "10"),
        make_movement(4, "01-03", 2, "receipt"),
        make_movement(5, "01-20", -7),
        make_movement(6, "02-01", -9),
        make_movement(7, "06-30", 12, "return"),
    ]
    assert_rows(
        value_stock_fifo(spark, deliver(stock_movements=movements)),
        [
            (1, month(1), 6, 2, 0, 19.0, 0.0, 16.0),
            (1, month(2), 0, 0, -3, 0.0, 0.0, 19.0),
            # The 2 January lot is exactly 180 days old, so it does not count as aged stock yet.
            (1, month(6), 9, 2, 0, 27.0, 17.0, -27.0),
        ],
    )


def test_stock_cover_uses_trailing_four_weeks_and_counts_stockout_days(spark, deliver):
    source = deliver(
        shop_orders=[
            make_order(1, "2024-03-03"),
            make_order(2, "2024-03-04"),
            make_order(3, "2024-03-31"),
        ],
        order_lines=[
            line(1, 1, 1, "1"),
            line(2, 2, 1, "1", quantity=14),
            line(3, 3, 3, "1", quantity=7),
        ],
        stock_movements=[
            make_movement(1, "03-01", 0),
            make_movement(2, "03-05", 6),
            make_movement(3, "04-01", 99),
            make_movement(4, "03-31", 1, product_id=2),
        ],
    )
    expected = [(1, 6, 0.5, 12.0, 4), (2, 1, 0.0, None, 0), (3, 0, 0.25, 0.0, 0)]
    assert_rows(stock_cover(spark, source), expected)


def test_gross_margin_falls_back_to_older_cost_when_newer_cost_expires(spark, deliver):
    costs = [
        (month(2), None, 1),
        (month(3), month(4), 2),
        (month(3), month(4), 3),
        (month(4), None, None),
    ]
    source = deliver(
        shop_orders=[
            make_order(n, str(month(n)), shipping_fee=Decimal(1)) for n in (1, 3, 4)
        ],
        order_lines=[line(n, n, 1, "10", quantity=2) for n in (1, 3, 4)],
        product_costs=[
            dict(
                cost_id=n, product_id=1, valid_from=start, valid_to=end, unit_cost=cost
            )
            for n, (start, end, cost) in enumerate(costs)
        ],
    )
    assert_rows(
        gross_margin(spark, source),
        [
            (month(1), 1, 1, 10.0, 0.0, 1.0, None, None),
            (month(3), 1, 0, 10.0, 6.0, 1.0, 3.0, 0.3),
            (month(4), 1, 0, 10.0, 2.0, 1.0, 7.0, 0.7),
        ],
    )


def test_promotion_lift_uses_regular_products_as_control_group(spark, deliver):
    states = {
        1: ("regular", "featured"),
        2: ("regular", "regular"),
        3: ("featured", "featured"),
    }
    states[4] = ("regular", "clearance")
    units = {(1, 1): 10, (1, 4): 45, (2, 1): 4, (2, 4): 6, (3, 4): 100}
    source = deliver(
        shop_products=[dict(product_id=n) for n in states],
        price_snapshots=[
            dict(product_id=n, snapshot_on=month(month_number), shelf_state=state)
            for n in states
            for month_number, state in zip((1, 4, 5), (*states[n], "regular"))
        ],
        shop_orders=[make_order(n, str(month(n))) for n in (1, 4)],
        order_lines=[
            line(n, order_id, product, "1", quantity=units[product, order_id])
            for n, (product, order_id) in enumerate(units)
        ],
    )
    assert_rows(
        promotion_lift(spark, source),
        [
            (month(4), None, "featured", 1, 10, 45, 1, 4, 6, 15.0, 3.0),
            (month(4), None, "clearance", 1, 0, 0, 1, 4, 6, 0.0, None),
        ],
    )
