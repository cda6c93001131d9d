"""Tests for stored tables: overwrites, upserts and recovery from failed writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, raise_error

from offerloom.runtime import create_small_df
from offerloom.sources import store as store_module
from offerloom.sources.store import Store
from tests.support import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "label string, id int")


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="offers"):
        store.read("offers")


def test_overwrite_replaces_table_without_affecting_existing_readers(store, rows):
    previous_version = store.write("offers", rows(("a", 1)))
    store.write("offers", rows(("b", 2)))
    assert_rows_equal(store.read("offers"), [("b", 2)])
    assert_rows_equal(previous_version, [("a", 1)])


def test_failed_write_leaves_previous_version_readable(store, rows, tmp_path):
    store.write("offers", rows(("a", 1)))
    with pytest.raises(PySparkException):
        store.write(
            "offers", rows(("b", 2)).withColumn("id", raise_error("label").cast("int"))
        )
    rows(("half", 3)).write.parquet(str(tmp_path / "offers" / "000007-full"))
    assert_rows_equal(store.read("offers"), [("a", 1)])
    assert_rows_equal(store.write("offers", rows(("c", 4))), [("c", 4)])


def test_upsert_keeps_latest_changes_after_compaction(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    table = store.table("ratings", ["id"])
    is_deleted = isnull("label")
    table.upsert(rows(("a", 1), ("b", 2), ("c", 3), (None, 9)), is_deleted)
    table.upsert(rows(("A", 1), (None, 2), ("d", 4)), is_deleted)
    table.upsert(rows(("B", 2), (None, 4)), is_deleted)
    assert_rows_equal(store.read("ratings"), [("A", 1), ("B", 2), ("c", 3)])
    table.upsert(rows(("e", 5)), is_deleted)
    assert len(table.current_folders()) == 1
    assert_rows_equal(store.read("ratings"), [("A", 1), ("B", 2), ("c", 3), ("e", 5)])


def test_partitioned_table_preserves_schema_even_when_empty(store, rows):
    assert store.write("none", rows(), partition_by=["label"]).columns == [
        "label",
        "id",
    ]
    assert_rows_equal(
        store.write("some", rows((None, 1)), partition_by=["label"]), [(None, 1)]
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_exports_round_trip(store, rows, tmp_path, file_format):
    records = [(' a "b",\\\nc ', 1), (None, 2)]
    store.export("report", rows(*records), file_format)
    assert list(tmp_path.glob(f"report/*/*.{file_format}"))
    assert_rows_equal(store.read("report"), records)
