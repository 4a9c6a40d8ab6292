"""Builders for small test extracts. All names, addresses and malformed text are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmart.sources.schemas import SCHEMAS


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    table = _to_arrow_table([dict(zip(struct_type.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, struct_type)


def write_extracts(source_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named extract. Missing columns are written as null."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), part_file)
    return str(source_dir)


def make_order(
    order_id: int, ordered_at: str, customer_id: int | None = 1, **overrides
) -> dict:
    """Build an order header. ``loaded_at`` defaults to ``ordered_at``."""
    ts = datetime.fromisoformat(ordered_at)
    row = dict(order_id=order_id, customer_id=customer_id, ordered_at=ts, loaded_at=ts)
    return {**row, "order_status": "open", **overrides}


def line(
    line_id: int, order_id: int, product_id: int | None, gross: str, **overrides
) -> dict:
    """Build an order line. ``quantity`` defaults to 1."""
    row = dict(line_id=line_id, order_id=order_id, product_id=product_id, quantity=1)
    return {**row, "gross_amount": Decimal(gross), **overrides}


def make_event(
    event_id: int, event_at: str, event_type: str, visitor_id: int = 1, **overrides
) -> dict:
    """Build an event. ``received_at`` defaults to ``event_at``."""
    ts = datetime.fromisoformat(event_at)
    row = dict(event_id=event_id, event_at=ts, received_at=ts, visitor_id=visitor_id)
    return {**row, "event_type": event_type, **overrides}


def make_correction(
    batch_no, line_id, order_id, ordered_at, gross="5", is_deleted=False
) -> dict:
    """Build an order line correction for product 1."""
    fields = dict(
        batch_no=batch_no,
        ordered_at=datetime.fromisoformat(ordered_at),
        is_deleted=is_deleted,
    )
    return line(line_id, order_id, 1, gross, **fields)


def make_customer_change(
    change_id, effective_on, recorded_at, segment, customer_id=1, is_deleted=False
) -> dict:
    """Build a change record holding the customer's state after the change."""
    return dict(
        change_id=change_id,
        customer_id=customer_id,
        effective_on=date.fromisoformat(effective_on),
        recorded_at=datetime.fromisoformat(recorded_at),
        segment=segment,
        is_deleted=is_deleted,
    )


class _RandomDataGenerator(random.Random):
    """Samples from small value sets so that ties, boundary values and hot keys are common."""

    def pick(self, *options):
        return self.choice(options)

    def money(self, *options: str | None) -> Decimal | None:
        amount = self.choice(options)
        return None if amount is None else Decimal(amount)

    def key(self, max_key: int) -> int | None:
        return self.pick(1, 1, 1, None, *[self.randint(-1, max_key) for _ in range(6)])

    def moment(self) -> datetime:
        day = datetime(2022, 12, 1) + timedelta(
            days=self.randrange(0, 760, self.pick(1, 7, 31))
        )
        new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
        time_of_day = timedelta(microseconds=self.pick(0, 36 * 10**9, 86_399_999_999))
        return new_york_dst_gap if self.random() < 0.05 else day + time_of_day

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.shuffle(rows)
        return rows


def _generate_catalogue(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    # Covers a ten-level hierarchy, a cycle with a child, a self-reference and a missing parent.
    parents = {
        1: None,
        **{n: n - 1 for n in range(2, 11)},
        11: 12,
        12: 13,
        13: 11,
        14: 13,
    }
    parents |= {15: 15, 16: 99}
    products = [
        dict(
            product_id=n,
            sku=f"SK-{n}" if n != 30 else "SK-1",
            brand=rng.pick("Été", " éTÉ ", "\tété", "Oak", "", "  ", None),
            category_id=rng.key(18),
            list_price=rng.money("4.99", "0", None),
            tags=rng.pick(None, [], [None], ["a", "a", None], ["a", "A", "b"], [""]),
        )
        for n in range(-1, 31)
    ]
    snapshot_dates = [
        date(2023, 1, 1),
        date(2023, 2, 1),
        *[date(2023, m, 1) for m in (4, 7, 10)],
    ]
    snapshots = [
        dict(
            product_id=n,
            snapshot_on=day,
            list_price=rng.money("5", "5", "5", "6", "7.50", "0", None),
            shelf_state=rng.pick("regular", "regular", "regular", "Regular", None),
        )
        for n in range(40)
        for day in [*snapshot_dates, date(2024, 1, 1), date(2024, 7, 1)]
        if rng.random() < 0.8
    ]
    return {
        "product_categories": [
            dict(category_id=n, parent_id=parent, category_name=f"Aisle {n % 9}")
            for n, parent in parents.items()
        ],
        "shop_products": products,
        "price_snapshots": rng.with_repeats(snapshots),
    }


def _generate_customers(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    names = (
        "Zoé Ash",
        "ZOÉ ASH ",
        "Zoe Ash",
        "Zoe Sah",
        "Zoe  Ash",
        "oe Ash",
        "Zoe As😀",
    )
    segments = ("CONSUMER", "FAMILY", "consumer", None)
    customers = [
        dict(
            customer_id=n,
            account_no=f"AC{n % 38}",
            customer_name=rng.pick(*names, "a", "b", "aa", " ", None),
            email=rng.pick(
                f" Box{n // 2}@shop.example", f"box{n // 2}@shop.example", "", "77"
            ),
            phone=rng.pick(
                f"+0 ({(n + 1) // 2})", f"0-{(n + 1) // 2}", "none", "77", None
            ),
            segment="PREMIUM" if n == 1 else rng.pick(*segments),
            country_code=rng.pick("XA", "XA", "xa", "XC", None),
            signed_up_on=date(2022, 1, rng.randint(1, 3)),
        )
        for n in range(-1, 40)
    ]
    changes = [
        dict(
            change_id=n,
            customer_id=rng.key(46) or 1,
            effective_on=rng.moment().date(),
            recorded_at=rng.moment(),
            segment=rng.pick("CONSUMER", *segments),
            country_code=rng.pick("XA", "XA", None),
            is_deleted=rng.random() < 0.25,
        )
        for n in range(200)
    ]
    return {
        "shop_countries": [
            dict(country_code=code, country_name=f"Land {code}", region_name=region)
            for code, region in (("XA", "North"), ("XB", "North"), ("XC", None))
        ],
        "shop_customers": customers,
        "customer_changes": rng.with_repeats(changes),
    }


def _generate_sales(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_line_fields() -> dict:
        return dict(
            product_id=rng.key(34),
            quantity=rng.pick(1, 1, 2, 3, 0, -1, 2_000_000_000),
            gross_amount=rng.money(
                "10", "10", "10", "0", "-10", "0.01", "33.33", "98765432.10"
            ),
            discount_rate=rng.money(
                "0", "0", "0.10", "0.01", "1", "1.01", "-0.10", None
            ),
        )

    def get_ship_dates(order: dict) -> list[date]:
        return [order["ordered_at"].date() + timedelta(days) for days in (-1, 0, 3, 40)]

    orders = [
        dict(
            order_id=n,
            customer_id=rng.key(48),
            ordered_at=(ordered_at := rng.moment()),
            loaded_at=ordered_at + timedelta(hours=rng.pick(0, 24, 24.001, 9000, -1)),
            channel=rng.pick("web", "web", "app", "Web", "kiosk", None),
            ship_country=rng.pick("XA", "XB", "XC", "ZZ", None),
            order_status="open",
            shipping_fee=rng.money("0", "0.01", "0.05", "4.99", "-1", None),
            header_total=rng.money("10", "10.05", "10.06", "20", None),
            buyer_note=rng.pick("ring twice", 'a "note",\nin two lines ', "", None),
        )
        for n in range(300)
    ]
    lines = [
        dict(
            line_id=n,
            order_id=(
                order_id := rng.pick(5, *[rng.randint(0, 310) for _ in range(5)])
            ),
            tax_rate=rng.money("0", "0.08", None),
            shipped_on=rng.pick(None, *get_ship_dates(orders[order_id % 300])),
            is_returned=rng.pick(True, False, None),
            **generate_line_fields(),
        )
        for n in range(700)
    ]
    corrections = [
        dict(
            line_id=n,
            batch_no=batch_no,
            order_id=rng.pick(5, rng.randint(0, 30), rng.randint(295, 320)),
            ordered_at=rng.moment(),
            is_deleted=rng.random() < 0.3,
            **generate_line_fields(),
        )
        for batch_no in (-1, 2, 7)
        for n in range(30)
    ]
    return {
        "shop_orders": orders,
        "order_lines": rng.with_repeats(lines),
        "order_corrections": rng.with_repeats(corrections),
    }


def _generate_events(rng: _RandomDataGenerator, orders: list[dict]) -> list[dict]:
    payloads = (
        '{"device":"mobile","campaign":"spring"}',
        ' {"campaign": "mail \\"A\\"", "q": " Été "} ',
        '{"camp\\u0061ign":"escaped","q":"été"}',
        '{"device":null,"campaign":"","q":"  "}',
        '{"device":{"os":[1,true]},"campaign":7,"q":false}',
        '{"error":{"campaign":"nested"}}',
        '{"campaign":"cut off","de',
        '{"campaign":"trailing"} text',
        '{"campaign":"two"},{"campaign":"objects"}',
        "{'campaign':'single quotes'}",
        '[{"campaign":"in a list"}]',
        *("{}", "null", "", '"campaign"', None),
    )
    events = []
    for n in range(900):
        event_type = rng.pick(
            "view", "view", "cart", "cart", "checkout", "purchase", "search", "View"
        )
        event_at = datetime(2024, 3, 9) + timedelta(
            minutes=30 * rng.randrange(rng.pick(90, 800))
        )
        event_at += timedelta(microseconds=rng.pick(0, 0, 0, 1))
        order = rng.choice(orders)
        if event_type == "purchase" and rng.random() < 0.4:
            event_at = order["ordered_at"] + timedelta(
                minutes=rng.pick(-10, 0, 10, 10.001)
            )
        events.append(
            dict(
                event_id=n,
                event_at=event_at,
                received_at=event_at
                + timedelta(hours=rng.pick(0, 0, 0, 1, 1.0001, 100, -0.5)),
                visitor_id=rng.key(25),
                customer_id=n % 3 if n % 23 == 0 else None,
                event_type=event_type,
                product_id=rng.key(34),
                order_id=rng.pick(order["order_id"], order["order_id"], 999, None),
                amount=rng.money("10", "20", None),
                props=rng.choice(payloads),
            )
        )
    return rng.with_repeats(events)


def _generate_text_lines(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def pick_mostly_valid(valid: tuple, invalid: tuple):
        return rng.choice(valid if rng.random() < 0.8 else (*invalid, "", " \t", None))

    def generate_fields() -> dict:
        return dict(
            order_no=pick_mostly_valid(("A-1", " a-1\t", "é-2"), ("#3", "back\\slash")),
            sku=pick_mostly_valid(
                ("SK-1", "sk-1 ", "SK-2"), ('BOX, 12" WIDE', "échantillon")
            ),
            quantity=pick_mostly_valid(
                ("2", "002"), ("0", "-0", "-3", "+1", "1.0", "３", "1234567890", "1\n")
            ),
            price=pick_mostly_valid(
                ("1.5", "1.50", "0"), ("-0", "-1.25", "1,5", "1.005", ".5", "5.", "1e2")
            ),
            ordered_at=pick_mostly_valid(
                ("2024-03-10 02:30:00", "10/03/2024 02:30", "29/02/2020 23:59"),
                (
                    "2023-02-29 10:00:00",
                    "2024-01-01 24:00:00",
                    "2024-1-01 10:00:00",
                    "2024-01-01",
                ),
            ),
            account_no=pick_mostly_valid(("AC1", "ac1"), ("AC999",)),
        )

    def generate_csv_record() -> str:
        values = [value or "" for value in generate_fields().values()]
        quoted = ",".join('"' + value.replace('"', '""') + '"' for value in values)
        unquoted = ",".join(values)
        return (
            pick_mostly_valid(
                (unquoted, quoted),
                (f"{unquoted},", quoted[:-1], f" {quoted}", f"{unquoted}\r"),
            )
            or ""
        )

    def generate_json_record() -> str:
        values = generate_fields()
        lines = [
            generate_fields(),
            {"quantity": rng.pick(3, -3, 1.5, True), "price": rng.pick(2.5, 7)},
            {},
        ]
        document = dict(
            order_no=values["order_no"], extra=[1], lines=rng.pick(lines, [], None)
        )
        text = json.dumps(document | rng.pick({}, {"buyer": None}, {"buyer": values}))
        return (
            pick_mostly_valid(
                (text,), (text[:-1], f"[{text}]", f"{text} {text}", "timed out", "{}")
            )
            or ""
        )

    staged_rows = [
        dict(
            record_id=n,
            received_at=datetime(2024, 1, rng.randint(1, 2)),
            **generate_fields(),
        )
        for n in range(300)
    ]
    file_names = ("b 1.csv", "a+%2F=ü/..", "007", "")
    records = [("csv", generate_csv_record()) for _ in range(300)]
    records += [("json", generate_json_record()) for _ in range(100)] + [
        ("xml", "<order/>")
    ]
    return {
        "dirty_lines": staged_rows,
        "feed_records": [
            dict(
                record_id=n,
                file_name=rng.choice(file_names),
                file_format=file_format,
                raw_text=text,
            )
            for n, (file_format, text) in enumerate(records)
        ],
    }


def _ledger(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def pick_float(*options: float) -> float | None:
        edge_cases = (float("nan"), float("inf"), -float("inf"), 1e300, None)
        return rng.choice(options if rng.random() < 0.85 else edge_cases)

    lines = [
        dict(
            l_orderkey=rng.randint(0, 44),
            l_partkey=rng.key(8),
            l_suppkey=rng.key(8),
            l_linenumber=rng.pick(1, 2, None),
            l_quantity=pick_float(1.0, 2.9, -2.9),
            l_extendedprice=pick_float(
                1.005, 2.675, -1.005, 104999.91, 0.1 + 0.2, 123456789012345.67
            ),
            l_discount=pick_float(0.0, 0.045, 0.1),
            l_tax=pick_float(0.08, 99.995),
            l_returnflag=rng.pick("R", "r", "N", None),
            l_shipdate=rng.pick(rng.moment(), None),
        )
        for _ in range(200)
    ]
    return {
        "region": [dict(r_regionkey=n, r_name=f"REGION_{n}") for n in range(2)],
        "nation": [
            dict(n_nationkey=n, n_name=f"NATION_{n}", n_regionkey=n % 2)
            for n in range(4)
        ],
        "customer": [
            dict(
                c_custkey=n,
                c_name=rng.pick("Ash", None),
                c_nationkey=rng.pick(0, 1, 9, None),
            )
            for n in range(8)
        ]
        + [dict(c_custkey=-1, c_name="Minus", c_nationkey=1)],
        "supplier": [
            dict(s_suppkey=n, s_nationkey=rng.pick(0, 1, 9, None)) for n in range(6)
        ]
        + [dict(s_suppkey=-1, s_nationkey=0)],
        "part": [
            dict(p_partkey=n, p_type=rng.pick("PROMO", "SMALL", None))
            for n in range(-1, 6)
        ],
        "orders": [
            dict(
                o_orderkey=n,
                o_custkey=rng.pick(rng.key(10), -1),
                o_totalprice=pick_float(10.005),
                o_orderdate=rng.pick(rng.moment(), rng.moment(), None),
            )
            for n in range(5, 50)
        ],
        "lineitem": rng.with_repeats(lines),
    }


def _generate_stock(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    costs = [
        dict(
            cost_id=n,
            product_id=rng.key(20) or 1,
            valid_from=(start := rng.moment().date()),
            valid_to=rng.pick(
                None, *[start + timedelta(days) for days in (-1, 0, 7, 31, 310)]
            ),
            unit_cost=rng.money("0", "1.25", "7", "12345678.91", None),
        )
        for n in range(200)
    ]
    movements = [
        dict(
            movement_id=n,
            product_id=rng.key(20) or 1,
            moved_on=(day := rng.moment().date()),
            booked_on=day + timedelta(rng.pick(0, 0, 0, -1, 40, 400)),
            movement_type=rng.pick(
                "receipt", "receipt", "Receipt", "shipment", "return"
            ),
            quantity=rng.choice(
                (-9, -5, -1, 0, 1, 5, 9) if n % 100 else (-(2**31), 2**31 - 1)
            ),
            unit_cost=rng.money("0", "1.25", "7", "-1", None),
        )
        for n in range(500)
    ]
    return {
        "product_costs": rng.with_repeats(costs),
        "stock_movements": rng.with_repeats(movements),
    }


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    """Generate all extracts with nulls, duplicates, ties, cycles, hot keys and orphaned rows."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_catalogue(rng)
        | _generate_customers(rng)
        | _generate_sales(rng)
        | _generate_text_lines(rng)
        | _ledger(rng)
    )
    return (
        tables
        | {"shop_events": _generate_events(rng, tables["shop_orders"])}
        | _generate_stock(rng)
    )
