"""Test the command-line interface."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from shopmart.cli import build_parser, main
from shopmart.jobs import discover_jobs
from tests.comparing import assert_rows
from tests.extracts import line, make_order


@pytest.mark.parametrize(
    ("command", "setting", "expected"),
    [
        ("segment_customers in --as-of 2024-05-01", "as_of", date(2024, 5, 1)),
        ("sessionize in --gap 5", "gap", timedelta(minutes=5)),
        ("discount_bands in --edges 0 0.5", "edges", [Decimal(0), Decimal("0.5")]),
        ("stream_sales in --files-per-batch 4", "files_per_batch", 4),
    ],
)
def test_options_are_parsed_to_setting_types(command, setting, expected):
    assert getattr(build_parser().parse_args(command.split()), setting) == expected


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in discover_jobs() if name not in help_text or name not in readme
    ] == []


def test_query_star_writes_result_to_output_dir(spark, deliver, tmp_path):
    source = deliver(
        shop_orders=[
            make_order(1, "2024-01-01", channel="web"),
            make_order(2, "2023-01-01", channel="app"),
        ],
        order_lines=[line(1, 1, 1, "10"), line(2, 2, 1, "20")],
        shop_customers=[],
        shop_products=[],
        shop_countries=[],
    )
    output_dir = str(tmp_path / "answer")
    query_args = [
        "--by",
        "channel",
        "--measures",
        "net_sales",
        "--where",
        '{"order_year": 2023}',
    ]
    main(
        ["query_star", source, *query_args, "--having", "true", "--output", output_dir]
    )
    assert_rows(spark.read.parquet(output_dir), [("app", 20.0)])


def test_compaction_retains_superseded_dirs_as_unused(
    spark, deliver, warehouse_dir, capsys
):
    for day in (1, 2):
        source = deliver(shop_orders=[make_order(day, f"2024-01-0{day}")])
        main(["load_orders_incrementally", source, "--warehouse-dir", warehouse_dir])
    main(["compact", warehouse_dir])
    capsys.readouterr()
    main(["unused", warehouse_dir])
    assert capsys.readouterr().out.count("/loaded_orders/") == 2
