"""Schema and data quality checks for input tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

logger = logging.getLogger(__name__)


class InvalidInput(ValueError):
    """Raised when input data fails validation."""


def require_columns(frame: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``InvalidInput`` naming the table and all required columns that are missing."""
    actual_columns = set(frame.columns)
    missing_columns = [name for name in required if name not in actual_columns]
    if missing_columns:
        raise InvalidInput(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_range(frame: DataFrame, column: str, low: float, high: float) -> None:
    """Raise ``InvalidInput`` if any value of ``column`` is outside ``[low, high]``."""
    n_out_of_range = frame.filter(~col(column).between(low, high)).count()
    if n_out_of_range:
        raise InvalidInput(
            f"{column} is outside {low}..{high} in {n_out_of_range} rows"
        )


def warn_on_nulls(table_name: str, null_counts: dict[str, int]) -> None:
    """Log one warning for each column that has nulls."""
    for name, null_count in null_counts.items():
        if null_count:
            logger.warning("%s.%s is null in %d rows", table_name, name, null_count)


def validate(
    frame: DataFrame, required: Iterable[str], table_name: str
) -> dict[str, int]:
    """Check that the required columns exist, warn about nulls and return their null counts."""
    required = list(required)
    require_columns(frame, required, table_name)
    counts_df = frame.agg(*[count_if(isnull(name)).alias(name) for name in required])
    null_counts = counts_df.first().asDict()
    warn_on_nulls(table_name, null_counts)
    return null_counts
