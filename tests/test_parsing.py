"""Test strict parsing of records and fields. All malformed input here is synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from shopmart.functions.records import (
    parse_csv_fields,
    extract_json_fields,
    extract_json_string,
)
from shopmart.functions.text import parse_time
from shopmart.sources.feeds import parse_json_orders
from tests.comparing import assert_rows
from tests.extracts import make_df


def run_parser(spark, parser, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parser(F.col("text"))).collect())


def parse_json_documents(spark, *documents):
    return parse_json_orders(
        make_df(spark, "raw_text string, file_name string", zip(documents))
    )


def test_csv_fields_round_trip(spark):
    rng, expected = random.Random(5), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"\\ \té\n#', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    expected['"' + '""x' * 50_000 + '",,'] = ['"x' * 50_000, "", ""]
    expected |= dict.fromkeys(
        ["a,b", "a,b,c,d", 'a"b,c,d', '"a"b,c,d', ' "a",b,c', '"a,b,c']
    )
    assert (
        run_parser(spark, lambda text: parse_csv_fields(text, 3), expected) == expected
    )


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "10/10/1582 00:00": datetime(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [
            "2024-01-01 10:00:60",
            "0000-01-01 10:00:00",
            "2024-01-01T10:00:00",
            "31/04/2024 10:00",
        ]
    )
    assert run_parser(spark, parse_time, expected) == expected


def test_json_numbers_are_validated_as_raw_text(spark):
    prices = ("12345678.90", "1.500", "1e2", '" -7 "', "null")
    document = (
        '{"lines":[' + ",".join(f'{{"price": {price}}}' for price in prices) + "]}"
    )
    assert_rows(
        parse_json_documents(spark, document).select("line_no", "price"),
        [(1, Decimal("12345678.90")), (2, None), (3, None), (4, -7), (5, None)],
    )


def test_json_schema_mismatch_populates_only_corrupt_record(spark):
    invalid_fields = [
        '"lines":{}',
        '"lines":"none"',
        '"lines":[{"sku":"a"},7]',
        '"buyer":[]',
        '"x":NaN',
    ]
    documents = [f'{{"order_no":"1",{field}}}' for field in invalid_fields] + [
        "[]",
        "null",
        " ",
    ]
    assert_rows(
        parse_json_documents(spark, *documents),
        [(*[None] * 8, text) for text in documents],
    )


def test_rejects_json_with_trailing_content_or_invalid_syntax(spark):
    malformed = [
        '{"q":"b"}],"z":[1',
        '{"q":"a","campaign":"c"}],"closed":true} junk',
        '{"q":"a"},"closed":true} junk',
        '{"q":"a"},"value":{"q":"b"}',
        '{"q":"a"}]',
        '{"q":"a"}}',
        '{"q":"a",1:2}',
        '{"q":"a","n":01}',
    ]
    expected = dict.fromkeys(malformed) | {' {"q":"}]"} ': "}]"}
    assert (
        run_parser(spark, lambda text: extract_json_string(text, "q"), expected)
        == expected
    )
    assert (
        run_parser(spark, lambda text: extract_json_fields(text, ["q"])["q"], expected)
        == expected
    )
    assert_rows(
        parse_json_documents(spark, *malformed).select("corrupt_record"), zip(malformed)
    )


def test_extract_json_fields_preserves_number_formatting(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.123",
        '{"a":[1.50,"2.50 \\" 3",true]}',
    ]
    expected = {f'{{"n 1":7, "q": {text}}}': text for text in numbers}
    expected |= {'{"q":"\\u0031.50\\\\"}': "1.50\\"}
    expected |= {'{"q":"' + '\\"1' * 50_000 + '"}': '"1' * 50_000}
    assert (
        run_parser(spark, lambda text: extract_json_fields(text, ["q"])["q"], expected)
        == expected
    )


def test_rejects_orders_with_nested_values_in_string_fields(spark):
    nested = [
        '{"order_no":{"x":1}}',
        '{"lines":[{"sku":["a"]}]}',
        '{"buyer":{"account_no":[]}}',
    ]
    flat = ['{"order_no":1.50}', '{"order_no":"[1]"}', '{"order_no":null}']
    assert_rows(
        parse_json_documents(spark, *nested, *flat).select(
            "order_no", "corrupt_record"
        ),
        [
            *((None, text) for text in nested),
            ("1.50", None),
            ("[1]", None),
            (None, None),
        ],
    )
