"""Tests for publishing, upserting and recovering warehouse tables."""

import random
import re

import pytest
from pyspark.sql import functions as F

from staplewatch.errors import BuildError, PublishConflict
from staplewatch.sources import partitioning
from staplewatch.sources import warehouse as storage
from staplewatch.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_physical_plan, get_input_files


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def list_files(directory) -> set:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_release_publishes_tables_atomically(spark, warehouse):
    with warehouse.release() as draft:
        draft.write_all({"a": spark.range(2), "b": spark.range(3)})
        assert warehouse.current().tables == {}
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (2, 3)
    with pytest.raises(BuildError, match="No table c"):
        warehouse.read("c")


def test_existing_readers_keep_snapshot_after_overwrite(spark, warehouse):
    snapshot_df = warehouse.publish("a", spark.range(5))
    warehouse.publish("a", spark.range(2))
    assert (snapshot_df.count(), warehouse.read("a").count()) == (5, 2)


def test_failed_release_is_rolled_back(spark, warehouse, tmp_path):
    warehouse.publish("a", spark.range(5))
    files_before = list_files(tmp_path)
    with pytest.raises(KeyboardInterrupt), warehouse.release() as draft:
        draft.write("a", spark.range(1))
        raise KeyboardInterrupt
    assert list_files(tmp_path) == files_before
    assert warehouse.read("a").count() == 5


def test_concurrent_writes_to_same_table_reject_later_publish(
    spark, warehouse, tmp_path
):
    with pytest.raises(PublishConflict), warehouse.release() as draft:
        draft.write("a", spark.range(1))
        Warehouse(spark, tmp_path).publish("a", spark.range(7))
    assert warehouse.read("a").count() == 7
    assert len(list((tmp_path / "data").iterdir())) == 1
    assert len(list(tmp_path.rglob("manifest.json"))) == 1


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse):
    warehouse.publish("c", spark.range(1))
    with warehouse.release() as draft:
        draft.write("a", spark.range(2))
        draft.withdraw("c")
        warehouse.publish("b", spark.range(7))
    assert {
        name: warehouse.read(name).count() for name in warehouse.current().tables
    } == {"a": 2, "b": 7}


def test_publish_conflicts_when_input_table_changed(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    with pytest.raises(
        PublishConflict, match="changed a"
    ), warehouse.release() as draft:
        draft.write("b", draft.read("a"))
        warehouse.publish("a", spark.range(7))
    assert set(warehouse.current().tables) == {"a"}


def test_empty_table_is_usable(spark, warehouse):
    warehouse.publish("a", spark.range(0))
    assert warehouse.current().is_usable("a")


@pytest.mark.parametrize("damage", ["lost file", "garbled file", "garbled manifest"])
def test_corrupt_table_is_not_usable(spark, warehouse, tmp_path, damage):
    file = get_input_files(warehouse.publish("a", spark.range(0, 100, 1, 3)))[-1]
    if damage == "garbled manifest":
        file = next(tmp_path.rglob("manifest.json"))
    if damage == "lost file":
        file.unlink()
    else:
        file.write_bytes(b"?" * file.stat().st_size)
    assert not warehouse.current().is_usable("a")
    warehouse.publish("a", spark.range(4))
    assert warehouse.read("a").count() == 4


@pytest.mark.parametrize("text", ["", '{"tab', "[]"])
def test_corrupt_manifest_is_logged_and_earlier_tables_are_preserved(
    spark, warehouse, tmp_path, caplog, text
):
    for name in "ab":
        warehouse.publish(name, spark.range(3))
    max(tmp_path.rglob("manifest.json")).write_text(text)
    max(tmp_path.rglob(".manifest.json.crc")).unlink()
    warehouse.publish("c", spark.range(1))
    assert set(warehouse.current().tables) == {"a", "c"}
    assert "0000000002/manifest.json is damaged" in caplog.text


def test_transient_failure_is_not_treated_as_corruption(spark, warehouse, monkeypatch):
    warehouse.publish("a", spark.range(3))
    failing_df = spark.range(1).filter("raise_error('An executor was lost') IS NULL")
    monkeypatch.setattr(storage.Release, "read", lambda *_: failing_df)
    with pytest.raises(Exception, match="An executor was lost"):
        warehouse.current().is_usable("a")


@pytest.mark.parametrize("partition_bytes", [1000, 10**9], ids=["partitioned", "whole"])
def test_upserts_and_deletes(spark, warehouse, monkeypatch, partition_bytes):
    monkeypatch.setattr(partitioning, "PARTITION_BYTES", partition_bytes)
    rng = random.Random(2)
    keys = [None, *range(7)]
    schema = "id long, value long"
    expected = dict.fromkeys(keys[:5], 1)
    warehouse.publish("a", spark.createDataFrame(list(expected.items()), schema))
    for step in range(2, 8):
        changes = {key: rng.choice([step, step, None]) for key in rng.sample(keys, 4)}
        with warehouse.release() as draft:
            changes_df = spark.createDataFrame(list(changes.items()), schema)
            draft.upsert("a", changes_df, ["id"], deleted=F.isnull("value"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(warehouse.read("a"), list(expected.items()))
        assert not re.search("Join|Exchange", get_physical_plan(warehouse.read("a")))
    assert (len(warehouse.current().tables["a"].rows) > 1) == (partition_bytes == 1000)


def test_compaction_preserves_appended_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_PARTS", 4)
    for step in range(7):
        with warehouse.release() as draft:
            draft.append("a", spark.range(step, step + 1, 1, 1))
    assert_same_rows(warehouse.read("a"), spark.range(7))
    assert len(warehouse.current().tables["a"].rows) <= 4
