"""Tests for loading CSV exports. All names and malformed values are synthetic."""

import csv
import logging
import math
from datetime import datetime

import pytest

from offerloom.plans.ingestion import load_raw_exports
from offerloom.plans.preparation import build_ratings
from offerloom.settings import STANDARD_PRODUCTS
from offerloom.sources import csv_exports
from offerloom.sources.csv_exports import read_export, read_exports
from offerloom.sources.schemas import (
    BUREAU,
    CATALOGUE,
    LOG,
    REGISTRY,
    get_declared_schema,
)
from offerloom.sources.store import Store, write_files
from offerloom.sources.validation import InvalidInput
from tests.support import make_arrow_table, assert_rows_equal, make_event

EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "line\r\nbreak\r",
    "  padded\t",
    " ",
    "#hash",
    "NaN",
    "null",
    "商店 \U0001f3ea",
    "long " * 3000,
]


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Treat every file as large and read it in input splits of a few thousand bytes."""
    monkeypatch.setattr(csv_exports, "MAX_UNSPLIT_BYTES", 0)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request):
    if request.param == "split files":
        request.getfixturevalue("small_splits")


def _write_log_csv(tmp_path, *lines: str, line_end: str = "\n") -> str:
    header = ",".join(["note", *reversed(get_declared_schema(LOG).names)])
    path = tmp_path / "log.csv"
    path.write_bytes(line_end.join([header, *lines, ""]).encode())
    return str(path)


def test_round_trip_preserves_values_except_empty_string_and_nan(
    spark, tmp_path, any_file_size
):
    recorded_at = datetime(2025, 3, 30, 2, 30, 0, 123456)
    preserved_events = [
        make_event(
            n,
            text,
            2**62,
            "active",
            channel=text,
            recorded_at=recorded_at,
            repayment_rate_pct=1e-7,
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    lossy_event = make_event(99, "", 1, "active", amount_requested_usd=math.nan)
    path = str(tmp_path / "log.csv")
    log_df = spark.createDataFrame(
        make_arrow_table(LOG, [*preserved_events, lossy_event]),
        get_declared_schema(LOG),
    )
    write_files(log_df, path, "csv")
    expected = make_arrow_table(
        LOG, [*preserved_events, make_event(99, None, 1, "active")]
    )
    assert_rows_equal(read_export(spark, path, LOG), expected)


def test_resolves_columns_by_name_and_parses_integers_with_decimal_zero(
    spark, tmp_path, any_file_size
):
    line = "x,2025-01-01 00:00:00,,,,4.0,,,2025-01-01,active,7.0,007,1"
    path = _write_log_csv(tmp_path, line, line_end="\r\n")
    expected = make_arrow_table(
        LOG, [make_event(1, "007", 7, "active", satisfaction_score=4)]
    )
    assert_rows_equal(read_export(spark, path, LOG), expected)


@pytest.mark.parametrize(
    "score, message", [("4.5", "whole number"), ("good", "log.csv")]
)
def test_type_mismatch_fails_the_load(spark, tmp_path, any_file_size, score, message):
    path = _write_log_csv(tmp_path, f"x,2025-01-01 00:00:00,,,,{score},,,,active,7,a,1")
    with pytest.raises(Exception, match=message):
        read_export(spark, path, LOG).collect()


def _write_events(path, texts: list[str], line_end: str) -> list[dict]:
    events = [
        make_event(number, "a", 1, "active", reason_rejection=text, channel=text)
        for number, text in enumerate(texts)
    ]
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        columns = get_declared_schema(LOG).names
        writer = csv.DictWriter(
            file, columns, lineterminator=line_end, quoting=csv.QUOTE_STRINGS
        )
        writer.writeheader()
        writer.writerows(events)
        file.write(line_end)
    return events


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_newlines_with_lf_and_crlf(
    spark, tmp_path, any_file_size, line_end
):
    texts = [*EDGE_CASE_TEXTS, "\n", '"\n"', "a\n\n\r\nb", '1,"a",2\n' * 1000]
    events = _write_events(tmp_path / "log.csv", texts, line_end)
    assert_rows_equal(
        read_export(spark, str(tmp_path), LOG), make_arrow_table(LOG, events)
    )


def test_large_files_are_split_across_partitions(spark, tmp_path, small_splits):
    texts = ["plain", "two\nlines"] * 200
    events = [
        row
        for name in "ab"
        for row in _write_events(tmp_path / f"{name}.csv", texts, "\n")
    ]
    log_df = read_export(spark, str(tmp_path), LOG)
    assert_rows_equal(log_df, make_arrow_table(LOG, events))
    assert log_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_large_file_with_unescaped_quotes_is_read_unsplit(
    spark, tmp_path, small_splits, caplog
):
    lines = [
        f'x,2025-01-01 00:00:00,5" pipe,,,,,,2025-01-01,active,7,a,{n}'
        for n in range(4)
    ]
    expected = make_arrow_table(
        LOG, [make_event(n, "a", 7, "active", channel='5" pipe') for n in range(4)]
    )
    assert_rows_equal(
        read_export(spark, _write_log_csv(tmp_path, *lines), LOG), expected
    )
    assert "not standard CSV" in caplog.text


def test_error_names_missing_export_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=REGISTRY):
        read_exports(spark, str(tmp_path), STANDARD_PRODUCTS)
    (tmp_path / f"{REGISTRY}.csv").write_text("record_no,country\n1,Kenya\n")
    with pytest.raises(
        InvalidInput, match=f"{REGISTRY} lacks required columns: sme_id"
    ):
        read_exports(spark, str(tmp_path), STANDARD_PRODUCTS)


def test_load_is_idempotent_and_uses_default_catalogue(
    spark, odd_data, tmp_path, caplog
):
    exports_dir = str(tmp_path / "exports")
    lake_dir = str(tmp_path / "lake")
    for name in (REGISTRY, BUREAU, LOG):
        source_df = spark.read.parquet(f"{odd_data}/{name}.parquet")
        write_files(source_df, f"{exports_dir}/{name}.csv", "csv")
    load_raw_exports(spark, exports_dir, lake_dir)
    with caplog.at_level(logging.WARNING):
        column_stats_df = load_raw_exports(spark, exports_dir, lake_dir)

    assert f"{LOG}.sme_id is null in" in caplog.text
    name_stats_df = column_stats_df.filter("column_name = 'product_name'")
    n_characters = sum(len(product[1]) for product in STANDARD_PRODUCTS)
    assert_rows_equal(
        name_stats_df, [(CATALOGUE, "product_name", 8, 0, 8, n_characters)]
    )
    assert (
        Store(spark, lake_dir).read(CATALOGUE).columns
        == get_declared_schema(CATALOGUE).names
    )
    assert Store(spark, lake_dir).read(LOG).count() == source_df.count()
    assert list(tmp_path.glob(f"lake/{LOG}/*/interaction_quarter=2025-10-01"))
    assert_rows_equal(
        build_ratings(spark, lake_dir),
        build_ratings(spark, odd_data).filter("sme_id <> ''"),
    )
