"""Helpers for materialising and broadcasting an operator's intermediate tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.operators.joins import is_broadcastable
from offerloom.runtime import materialise, get_task_count

ROWS_PER_FILE = 20_000


def materialise_compacted(df: DataFrame, like: DataFrame) -> DataFrame:
    """Materialise ``df``, compacting it to a file count based on the row count of ``like``.

    ``like`` should be cheap to count. The shuffle partition count is tuned for the full corpus, and
    most intermediate tables are far smaller, so they would otherwise become thousands of tiny files.
    """
    n_files = max(1, math.ceil(like.count() / ROWS_PER_FILE))
    needs_compaction = 4 * n_files < get_task_count(df.sparkSession)
    return materialise(df.repartition(n_files) if needs_compaction else df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows; ``df`` should be materialised and narrow."""
    return broadcast(df) if is_broadcastable(df) else df
