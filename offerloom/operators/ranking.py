"""Top-n selection and row numbering that are robust to key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from offerloom.functions.numeric import quantise_score
from offerloom.runtime import materialise, get_task_count

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int | None,
    rank: str = "rank",
) -> DataFrame:
    """Number the rows of each key from 1 and keep the first ``n``, or all if ``n`` is None.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn(rank, row_number().over(window))
    return ranked_df if n is None else ranked_df.filter(col(rank) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in sort order."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_products(
    scores_df: DataFrame,
    n: int | None,
    keys: Sequence[str] = ("sme_id",),
    score: str = "score",
    rank: str = "rank",
) -> DataFrame:
    """Return the ``n`` highest-scoring products per key, breaking ties by lowest product id."""
    return top_n_per_key(
        scores_df, keys, [quantise_score(col(score)).desc(), "product_id"], n, rank
    )


def top_products_in_page(
    page: Column, score: Callable[[Column], Column], n: int
) -> Column:
    """Return the top ``n`` of an array of structs with ``product_id``, ordered as in ``top_products``."""

    def build_sort_key(product: Column, index: Column) -> Column:
        return struct(
            -quantise_score(score(product)), product["product_id"], index.alias("place")
        )

    top_sort_keys = F.slice(sort_array(transform(page, build_sort_key)), 1, n)
    return transform(top_sort_keys, lambda sort_key: get(page, sort_key["place"]))


def with_global_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add each row's 0-based ``position`` in a total order, without sorting in a single task.

    Rows are range-partitioned and sorted within partitions. A partition's offset is the total row
    count of the preceding partitions. The offsets table has only one row per partition.
    """
    partitioned_df = df.repartitionByRange(get_task_count(df.sparkSession), *order_by)
    sorted_df = materialise(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes_df = sorted_df.groupBy("_range").agg(
        count("*").alias("n"), F.min("_serial").alias("first")
    )
    n_preceding = F.sum("n").over(Window.orderBy("_range")) - col("n")
    offsets_df = sizes_df.select("_range", (n_preceding - col("first")).alias("_shift"))
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias("position")
    )
