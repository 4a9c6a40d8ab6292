"""Tests for warehouse publishing, partitioning, compaction and the checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shopmart.scratch import materialize, get_checkpoint_dir
from shopmart.sources.files import fingerprint
from shopmart.sources.tables import read_source
from shopmart.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.extracts import make_df

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
ROWS = [(JANUARY, 1), (FEBRUARY, 2), (None, 3)]


def make_monthly_df(spark, rows):
    return make_df(spark, "month date, n int", rows)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    seeded_warehouse = Warehouse(spark, warehouse_dir)
    seeded_warehouse.replace("sales", make_monthly_df(spark, ROWS), "month")
    seeded_warehouse.publish(step=1)
    return seeded_warehouse


def test_writes_and_progress_are_visible_only_after_publish(spark, warehouse):
    warehouse.append("sales", make_monthly_df(spark, [(JANUARY, 4)]))
    warehouse.replace("other", make_monthly_df(spark, []))
    before = Warehouse(spark, warehouse.path)
    warehouse.publish(step=2)
    after = Warehouse(spark, warehouse.path)

    assert (list(before), before.progress) == (["sales"], {"step": 1})
    assert_rows(before.read("sales"), ROWS)
    assert (list(after), after.progress) == (["other", "sales"], {"step": 2})
    assert_rows(after.read("sales"), [*ROWS, (JANUARY, 4)])


def test_replace_partitions_clears_target_partitions_without_new_rows(spark, warehouse):
    february_files = warehouse.read("sales", [FEBRUARY]).inputFiles()
    warehouse.replace_partitions(
        "sales", make_monthly_df(spark, [(JANUARY, 9)]), [JANUARY, None]
    )
    assert_rows(warehouse.read("sales"), [(JANUARY, 9), (FEBRUARY, 2)])
    assert warehouse.read("sales", [FEBRUARY]).inputFiles() == february_files


def test_replace_with_accepted_returns_rejected_rows_with_all_columns(spark, warehouse):
    rows = [
        (JANUARY, 1, True),
        (JANUARY, 2, False),
        (FEBRUARY, 3, None),
        (None, 4, True),
    ]
    validated_df = make_df(spark, "month date, n int, accepted boolean", rows)
    rejected_df = warehouse.replace_with_accepted(
        "sales", validated_df, ["month", "n"], "month"
    )
    assert_rows(warehouse.read("sales"), [(JANUARY, 1)])
    assert_rows(rejected_df, rows[1:])


def test_publish_rejects_concurrent_writer(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.path)
    warehouse.publish(step=2)
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(step=3)


def test_compaction_preserves_rows_and_reports_unused_folders(spark, warehouse):
    warehouse.append("sales", make_monthly_df(spark, [(JANUARY, 4)]))
    assert warehouse.unused_folders() == []
    uncompacted_files = warehouse.read("sales", [JANUARY]).inputFiles()
    warehouse.compact("sales")

    assert_rows(warehouse.read("sales"), [*ROWS, (JANUARY, 4)])
    assert len(warehouse.read("sales", [JANUARY]).inputFiles()) == 1
    unused = [
        file for f in warehouse.unused_folders() for file in Path(f).rglob("*.parquet")
    ]
    assert sorted(f"file://{file}" for file in unused) == sorted(uncompacted_files)


def test_rejects_string_partition_column(spark, warehouse):
    with pytest.raises(TypeError):
        warehouse.replace("names", make_df(spark, "name string, n int", []), "name")


def test_read_source_preserves_malformed_json(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "rows.json").write_text('{"n": 1}\n{"n": \n')
    assert_rows(
        read_source(spark, str(tmp_path), "json", "n int"),
        [(1, None), (None, '{"n": ')],
    )


def test_fingerprint_detects_same_size_file_overwrite(spark, tmp_path):
    part_file = tmp_path / "day=1" / "part"
    part_file.parent.mkdir()
    part_file.write_text("old")
    before = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == before
    part_file.write_text("new")
    assert fingerprint(spark, [str(tmp_path)]) != before


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before
    assert materialized_df.count() == 3
    assert Path(Warehouse(spark).path).parent == checkpoint_dir


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
