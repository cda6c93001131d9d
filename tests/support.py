"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.models import factors, training_set
from offerloom.operators import joins, matrix, scoring, tiles
from offerloom.plans import sql
from offerloom.runtime import create_small_df
from offerloom.search import by_profile, by_ratings, signatures
from offerloom.sources import schemas

Rows = DataFrame | pa.Table | Sequence

_OTHER_SCHEMAS = {
    schemas.CRM_LINES: "line_id bigint, file_name string, line_text string",
    schemas.FEEDBACK: """
        feedback_id bigint, sme_id string, product_id bigint, rating double,
        rated_at timestamp_ntz""",
    schemas.CARD_ACCOUNTS: """
        account_id bigint, credit_limit double, delay_code int, defaulted_next_month int""",
    schemas.ECONOMICS: """
        product_id bigint, avg_value_usd double, fee_rate double, mix_weight double""",
    schemas.MODEL_VERSIONS: """
        run_id string, model_name string, version_no int, algorithm_name string,
        created_at timestamp_ntz, rmse double, mae double, current_alias string""",
}


@contextmanager
def tight_limits() -> Iterator[None]:
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(joins, "PAGE_ROWS", 7)
        patch.setattr(scoring, "PAGE_PRODUCTS", 30)
        patch.setattr(tiles, "TILE_ROWS", 25)
        patch.setattr(training_set, "MAX_SHARED_VALUES", 10)
        patch.setattr(factors, "SHARD_RATINGS", 8)
        patch.setattr(matrix, "BLOCK_COLUMNS", 30)
        patch.setattr(signatures, "TARGET_BUCKET_SIZE", 20)
        patch.setattr(by_ratings, "BLOCK_ROWS", 32)
        patch.setattr(by_ratings, "TILE_TASTES", 25)
        patch.setattr(by_profile, "CELL_SIZE", 40)
        yield


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    ddl = _OTHER_SCHEMAS.get(table_name)
    schema = StructType.fromDDL(ddl) if ddl else schemas.get_declared_schema(table_name)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_table(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(table_name, rows), folder / f"{table_name}.parquet")


def make_event(
    interaction_id: int, sme_id: str, product_id: int, event_type: str, **overrides
) -> dict:
    """Build a CRM log row."""
    return {
        "interaction_id": interaction_id,
        "sme_id": sme_id,
        "product_id": product_id,
        "interaction_type": event_type,
        "interaction_date": date(2025, 1, 1),
        "recorded_at": datetime(2025, 1, 1),
    } | overrides


def make_feedback(
    feedback_id: int, sme_id: str, product_id: int, rating: float, *day_and_hour: int
) -> dict:
    """Build a feedback row rated on the given day, and optionally hour, of January 2026."""
    return {
        "feedback_id": feedback_id,
        "sme_id": sme_id,
        "product_id": product_id,
        "rating": rating,
        "rated_at": datetime(2026, 1, *day_and_hour),
    }


def make_ratings_df(
    spark: SparkSession, ratings_by_sme: dict[str, dict[int, float]]
) -> DataFrame:
    rows = [
        (sme_id, p, float(r))
        for sme_id, ratings in ratings_by_sme.items()
        for p, r in ratings.items()
    ]
    return create_small_df(
        spark, rows, "sme_id string, product_id bigint, rating double"
    )


def run_reference_sql(
    job_name: str, folder: str | Path, **extra_tables: pa.Table
) -> tuple[list[str], list]:
    """Run a job's reference SQL on the tables in ``folder`` and return its columns and rows."""
    return query(sql.render_statement(job_name), folder, **extra_tables)


def query(
    text: str, folder: str | Path, **extra_tables: pa.Table
) -> tuple[list[str], list]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        result = connection.sql(text)
        return result.columns, result.fetchall()


def assert_matches_reference_sql(
    result: Rows, job_name: str, folder: str | Path, **extra_tables
) -> None:
    columns, rows = run_reference_sql(job_name, folder, **extra_tables)
    assert result.schema.names == columns
    assert_rows_equal(result, rows)


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(rows: Rows) -> list[list]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted(map(list, rows), key=lambda row: repr(_round_floats(row)))


def _round_floats(value):
    if isinstance(value, list):
        return [_round_floats(item) for item in value]
    return round(value, 6) + 0.0 if isinstance(value, float) else value


def _is_close(value, wanted) -> bool:
    if isinstance(value, list) and isinstance(wanted, list):
        return len(value) == len(wanted) and all(map(_is_close, value, wanted))
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-8, abs_tol=2e-9)
    return value == wanted
