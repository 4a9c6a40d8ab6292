"""Schemas for all raw extracts, and the minimal constraints that jobs rely on.

Timestamps are timezone-naive and represent UTC.
"""

from collections.abc import Sequence
from dataclasses import dataclass

SHOP_SCHEMAS = {
    "order_lines": """
        line_id bigint, order_id bigint, product_id bigint, quantity int,
        gross_amount decimal(18,2), discount_rate decimal(4,2), tax_rate decimal(4,2),
        shipped_on date, is_returned boolean""",
    "shop_orders": """
        order_id bigint, customer_id bigint, ordered_at timestamp_ntz, loaded_at timestamp_ntz,
        channel string, ship_country string, order_status string, shipping_fee decimal(18,2),
        header_total decimal(18,2), buyer_note string""",
    "order_corrections": """
        line_id bigint, batch_no int, order_id bigint, ordered_at timestamp_ntz,
        product_id bigint, quantity int, gross_amount decimal(18,2), discount_rate decimal(4,2),
        is_deleted boolean""",
    "shop_customers": """
        customer_id bigint, account_no string, customer_name string, email string, phone string,
        segment string, country_code string, signed_up_on date""",
    "customer_changes": """
        change_id bigint, customer_id bigint, effective_on date, recorded_at timestamp_ntz,
        segment string, country_code string, is_deleted boolean""",
    "shop_products": """
        product_id bigint, sku string, product_name string, brand string, category_id bigint,
        list_price decimal(18,2), tags array<string>, blurb string""",
    "price_snapshots": """
        product_id bigint, snapshot_on date, list_price decimal(18,2), shelf_state string""",
    "product_costs": """
        cost_id bigint, product_id bigint, valid_from date, valid_to date,
        unit_cost decimal(18,2)""",
    "stock_movements": """
        movement_id bigint, product_id bigint, moved_on date, booked_on date,
        movement_type string, quantity int, unit_cost decimal(18,2), line_id bigint""",
    "shop_events": """
        event_id bigint, event_at timestamp_ntz, received_at timestamp_ntz, visitor_id bigint,
        customer_id bigint, event_type string, product_id bigint, order_id bigint,
        amount decimal(18,2), props string""",
    "dirty_lines": """
        record_id bigint, received_at timestamp_ntz, order_no string, sku string,
        quantity string, price string, ordered_at string, account_no string""",
    "feed_records": "record_id bigint, file_name string, file_format string, raw_text string",
    "product_categories": "category_id bigint, parent_id bigint, category_name string",
    "shop_countries": "country_code string, country_name string, region_name string",
}

# Trade ledger tables (orders and suppliers), modeled on the TPC-H schema.
LEDGER_SCHEMAS = {
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

SCHEMAS = {**SHOP_SCHEMAS, **LEDGER_SCHEMAS}


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table: ``key`` is unique, and ``key`` and ``required`` are non-null.

    If ``may_repeat`` is set, duplicate keys are allowed as long as the rows are exact duplicates.
    """

    key: Sequence[str]
    required: Sequence[str] = ()
    may_repeat: bool = False


CONSTRAINTS = {
    "order_lines": TableConstraints(
        ["line_id"], ["order_id", "quantity", "gross_amount"], may_repeat=True
    ),
    "shop_orders": TableConstraints(
        ["order_id"], ["ordered_at", "loaded_at", "order_status"]
    ),
    "order_corrections": TableConstraints(
        ["batch_no", "line_id"],
        ["order_id", "ordered_at", "quantity", "gross_amount", "is_deleted"],
        may_repeat=True,
    ),
    "shop_customers": TableConstraints(["customer_id"], ["account_no", "signed_up_on"]),
    "customer_changes": TableConstraints(
        ["change_id"],
        ["customer_id", "effective_on", "recorded_at", "is_deleted"],
        may_repeat=True,
    ),
    "shop_products": TableConstraints(["product_id"], ["sku"]),
    "price_snapshots": TableConstraints(["product_id", "snapshot_on"], may_repeat=True),
    "product_costs": TableConstraints(
        ["cost_id"], ["product_id", "valid_from"], may_repeat=True
    ),
    "stock_movements": TableConstraints(
        ["movement_id"],
        ["product_id", "moved_on", "booked_on", "movement_type", "quantity"],
        may_repeat=True,
    ),
    "shop_events": TableConstraints(
        ["event_id"], ["event_at", "received_at", "event_type"], may_repeat=True
    ),
    "dirty_lines": TableConstraints(["record_id"], ["received_at"]),
    "feed_records": TableConstraints(
        ["record_id"], ["file_name", "file_format", "raw_text"]
    ),
    "product_categories": TableConstraints(["category_id"], ["category_name"]),
    "shop_countries": TableConstraints(["country_code"], ["country_name"]),
}
