"""Exact order statistics without sorting a whole group in one task.

Spark's ``percentile`` collects every distinct value of a group in one task. Here a first pass
counts rows in ordered buckets, and a second sorts only the buckets containing a target position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    lit,
    log1p,
    rint,
    signum,
    size,
    when,
)

from offerloom.operators.joins import broadcast_if_small

# Numbers share a bucket only if they are within about 0.1% of each other.
BUCKETS_PER_LOG_UNIT = 1_024


def get_rows_at_positions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    bucket: Column,
    positions: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``order_by`` values at the given sorted positions for each non-null ``key``.

    ``bucket`` must be non-decreasing in ``order_by``. ``positions`` maps the key's row count to an
    array of 1-based positions. Returns the key, ``n_rows``, ``position`` and the sort columns.
    """
    bucketed_df = df.select(key, bucket.alias("bucket"), *order_by)
    key_window = Window.partitionBy(key)
    count = col("count")
    last_position = col("last")

    def filter_in_range(target_positions: Column) -> Column:
        return F.filter(
            target_positions,
            lambda pos: (pos > last_position - count) & (pos <= last_position),
        )

    bucket_counts_df = bucketed_df.groupBy(key, "bucket").count()
    cumulative_df = bucket_counts_df.withColumns(
        {
            "last": F.sum(count).over(key_window.orderBy("bucket")),
            "n_rows": F.sum(count).over(key_window),
        }
    )
    target_buckets_df = cumulative_df.select(
        key,
        "bucket",
        "n_rows",
        (last_position - count).alias("before"),
        filter_in_range(array_distinct(positions(col("n_rows")))).alias("wanted"),
    ).filter(size("wanted") > 0)

    candidates_df = bucketed_df.join(
        broadcast_if_small(target_buckets_df), [key, "bucket"]
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy(*order_by)
    return (
        candidates_df.groupBy(*target_buckets_df.columns, *order_by)
        .count()
        .withColumn("last", col("before") + F.sum(count).over(bucket_window))
        .select(
            key,
            "n_rows",
            explode(filter_in_range(col("wanted"))).alias("position"),
            *order_by,
        )
    )


def compute_exact_quantiles(
    df: DataFrame, key: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``column`` per ``key``, one column per quantile.

    Nulls are ignored; keys with no non-null values are omitted.
    """
    value = col(column)

    def get_bounds_and_weight(
        quantile: float, n_rows: Column
    ) -> tuple[Column, Column, Column]:
        exact_position = quantile * (n_rows - 1) + 1
        lower_position = floor(exact_position)
        return lower_position, ceil(exact_position), exact_position - lower_position

    def get_positions(n_rows: Column) -> Column:
        return array(
            *[
                p
                for q in quantiles.values()
                for p in get_bounds_and_weight(q, n_rows)[:2]
            ]
        )

    def interpolate(quantile: float) -> Column:
        lower_position, upper_position, weight = get_bounds_and_weight(
            quantile, col("n_rows")
        )
        low = F.max(when(col("position") == lower_position, value))
        high = F.max(when(col("position") == upper_position, value))
        return when(low == high, low).otherwise(low + (high - low) * F.max(weight))

    bucket = rint(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bounds_df = get_rows_at_positions(
        df.filter(value.isNotNull()), key, [column], bucket, get_positions
    )
    return bounds_df.groupBy(key).agg(
        *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
    )


def compute_global_quantiles(
    df: DataFrame, value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row with the table-wide quantiles of ``value``, or nulls if there are no values."""
    values_df = df.select(lit("all").alias("scope"), value.alias("value"))
    quantiles_df = compute_exact_quantiles(values_df, "scope", "value", quantiles)
    return quantiles_df.agg(*[F.max(name).alias(name) for name in quantiles])
