"""Global aggregates, as scalar columns for reports and as arrays for model fitting."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

FAN_IN = 16
_SUM_SCHEMA = "partial_sum binary"


def scalar(frame: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over ``frame`` as a scalar subquery, usable in any other DataFrame."""
    return frame.agg(agg_expr).scalar()


def row_count(frame: DataFrame) -> Column:
    """Return the row count of ``frame`` as a scalar subquery."""
    return scalar(frame, count("*"))


def sme_count(frame: DataFrame) -> Column:
    """Return the number of distinct SMEs in ``frame`` as a scalar subquery."""
    return scalar(frame, count_distinct("sme_id"))


def share_of_total(count_col: str) -> Column:
    """Return each row's share of the column total. For summary tables only: uses a single partition."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy())


def weighted_overall_mean(value_col: str, count_col: str) -> Column:
    """Return the overall mean of ``value_col`` weighted by ``count_col``, on each row of a summary table."""
    global_window = Window.partitionBy()
    return F.sum(col(value_col) * col(count_col)).over(global_window) / F.sum(
        count_col
    ).over(global_window)


def sum_of_batches(
    frame: DataFrame,
    n_partitions: int,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the fixed-length vectors that ``summarise`` returns for each batch of ``frame``.

    Each task emits one partial sum. These are combined by tree aggregation, so no process receives
    more than ``FAN_IN`` of them.
    """
    sums_df = frame.mapInArrow(_make_partial_aggregator(summarise), _SUM_SCHEMA)
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(
            _make_partial_aggregator(_add_partial_sums), _SUM_SCHEMA
        )
    return sum(np.frombuffer(row.partial_sum) for row in sums_df.collect())


def _add_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
    return sum(
        np.frombuffer(serialised.as_buffer()) for serialised in batch["partial_sum"]
    )


def _make_partial_aggregator(summarise: Callable[[pa.RecordBatch], np.ndarray]):
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(summarise(batch) for batch in batches if batch.num_rows)
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {"partial_sum": [partial_sum.astype(np.float64).tobytes()]}
            )

    return sum_partition
