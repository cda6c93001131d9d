"""Consecutive row numbering for groups that are too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from offerloom.runtime import materialise, get_task_count


def add_shuffled_group_index(
    df: DataFrame, group_col: str, row_key: Column, lookup: DataFrame | None = None
) -> DataFrame:
    """Add ``place``, a zero-based row index per ``group_col``, ordered by a hash of ``row_key``.

    The hash range is split into buckets that are numbered independently and offset by the row
    count of the preceding buckets, so no task processes a whole group and the result does not
    depend on partitioning. ``lookup`` must have one row per group; its columns are joined to the
    bucket offsets and carried into the result. ``df`` is read twice, so it should be cheap to
    compute or materialised.
    """
    n_bits = get_task_count(df.sparkSession).bit_length() + 1
    key_hash = xxhash64(row_key)
    bucketed = df.withColumn("stretch", shiftright(key_hash, 64 - n_bits))
    counts = bucketed.groupBy(group_col, "stretch").agg(count("*").alias("n_rows"))
    running_total = F.sum("n_rows").over(
        Window.partitionBy(group_col).orderBy("stretch")
    )
    offsets = counts.select(
        group_col, "stretch", (running_total - col("n_rows")).alias("place")
    )
    if lookup is not None:
        offsets = offsets.join(lookup, group_col)
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "stretch").orderBy(key_hash, row_key)
    )
    numbered = bucketed.join(offsets, [group_col, "stretch"]).withColumn(
        "place", col("place") + row_number - 1
    )
    return numbered.drop("stretch")


def add_global_index(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add ``place``, a zero-based global row index ordered by ``sort_key``, which must be unique."""
    partitioned = df.repartitionByRange(sort_key).withColumn(
        "stretch", spark_partition_id()
    )
    partitioned = materialise(partitioned)
    running_total = F.sum("count").over(Window.orderBy("stretch"))
    counts = partitioned.groupBy("stretch").count()
    offsets = counts.select("stretch", (running_total - col("count")).alias("place"))
    row_number = F.row_number().over(Window.partitionBy("stretch").orderBy(sort_key))
    # ``offsets`` has one row per partition, so it is small enough to broadcast.
    numbered = partitioned.join(broadcast(offsets), "stretch")
    return numbered.withColumn("place", col("place") + row_number - 1).drop("stretch")
