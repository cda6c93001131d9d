"""Tests that streams match the batch result regardless of input order, batching, failures and replays."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from offerloom.cli import JOBS
from offerloom.plans import streams
from offerloom.settings import DEFAULTS
from offerloom.sources.schemas import (
    BUREAU,
    EVENT_COLUMNS,
    IMPRESSIONS,
    LOG,
    REGISTRY,
    REQUESTS,
)
from offerloom.sources.store import StoredTable
from tests.support import assert_matches_reference_sql, assert_rows_equal, query

# Input tables for each streaming job, in arrival order. Each entry delivers half of the table.
INPUT_TABLES_BY_JOB = {
    "stream_ratings_upsert": [LOG, LOG],
    "stream_daily_funnel": [LOG, LOG],
    "stream_mode_transitions": [LOG, LOG],
    "stream_offer_conversions": [LOG, IMPRESSIONS, IMPRESSIONS, LOG],
    "stream_click_through": [IMPRESSIONS, IMPRESSIONS],
    "stream_cold_start_serving": [REQUESTS, REQUESTS],
}
ONE_FILE_PER_BATCH_SETTINGS = DEFAULTS.updated(streams={"files_per_batch": 1})


def _append_next_half(source_dir: str, input_dir: Path, table_name: str) -> None:
    """Write the next random half of a table to the stream's input directory.

    The second file's modification time is backdated by years to simulate a late-arriving file.
    """
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    row_indices = np.random.default_rng(10).permutation(table.num_rows)[file_index::2]
    pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")
    if file_index:
        os.utime(table_dir / f"{file_index}.parquet", (1e9, 1e9))


@pytest.mark.parametrize("name", INPUT_TABLES_BY_JOB)
def test_stream_recovers_from_failure_after_write(
    spark, odd_data, tmp_path, monkeypatch, name
):
    for static_table in {REGISTRY, BUREAU, LOG} - set(INPUT_TABLES_BY_JOB[name]):
        shutil.copy(f"{odd_data}/{static_table}.parquet", tmp_path)
    job_args = spark, str(tmp_path), str(tmp_path / "out"), ONE_FILE_PER_BATCH_SETTINGS
    *initial_tables, last_table = INPUT_TABLES_BY_JOB[name]
    for table in initial_tables:
        _append_next_half(odd_data, tmp_path, table)
    JOBS[name](*job_args)
    _append_next_half(odd_data, tmp_path, last_table)
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        JOBS[name](*job_args)
    assert_matches_reference_sql(JOBS[name](*job_args), name, odd_data)


def test_events_are_deduplicated_across_restarts(spark, odd_data, tmp_path):
    for _ in range(2):
        _append_next_half(odd_data, tmp_path, LOG)
        deduplicated = streams.stream_distinct_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    columns = ", ".join(EVENT_COLUMNS)
    _, distinct_events = query(f"SELECT DISTINCT {columns} FROM {LOG}", odd_data)
    _, source_rows = query(f"SELECT interaction_id, {columns} FROM {LOG}", odd_data)
    assert_rows_equal(deduplicated.drop("interaction_id"), distinct_events)
    assert set(map(tuple, deduplicated.collect())) <= set(source_rows)


def test_stream_with_empty_input_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=LOG):
        streams.stream_ratings_upsert(spark, str(tmp_path))
    (tmp_path / f"{LOG}.parquet").mkdir()
    ratings = streams.stream_ratings_upsert(spark, str(tmp_path))
    assert ratings.columns == ["sme_id", "product_id", "rating"] and ratings.isEmpty()
