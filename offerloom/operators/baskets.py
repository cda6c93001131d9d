"""Baskets: one row per SME with its products and ratings as arrays.

Basket size is bounded by the number of products, regardless of an SME's event count. Most models
operate on baskets because all of an SME's data is then available in a single row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    try_divide,
)

from offerloom.functions.arrays import MAX_DENSE_COLUMNS, SparseRows, chunks, to_numpy
from offerloom.functions.numeric import total
from offerloom.operators.joins import is_broadcastable, hash_join, salted_join
from offerloom.runtime import get_task_count


def baskets_of(
    ratings: DataFrame, by: Sequence[str] = (), n_partitions: int | None = None
) -> DataFrame:
    """Aggregate ratings per SME into parallel ``products`` (ascending) and ``ratings`` arrays."""
    entries = sort_array(collect_list(struct("product_id", "rating")))
    return (
        ratings.repartition(
            n_partitions or get_task_count(ratings.sparkSession), "sme_id"
        )
        .groupBy("sme_id", *by)
        .agg(entries.alias("entries"))
        .select(
            "sme_id",
            *by,
            col("entries.product_id").alias("products"),
            col("entries.rating").alias("ratings"),
        )
    )


def add_smes_without_baskets(baskets: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the registered SMEs that have no basket; their ``products`` and ``ratings`` are null."""
    return baskets.join(registry.select("sme_id").distinct(), "sme_id", "full")


def mean_rating() -> Column:
    """Return the mean rating of a basket, or null if it is empty."""
    return try_divide(total("ratings"), size("ratings"))


def explode_basket(product_col: str = "product_id") -> Column:
    """Explode a basket into one row per entry, with columns ``product_col`` and ``rating``."""
    return inline(arrays_zip("products", "ratings")).alias(product_col, "rating")


def is_new_product() -> Column:
    """Return true if ``product_id`` is not in ``products``, or ``products`` is null (no basket)."""
    return ~coalesce(array_contains("products", col("product_id")), lit(False))


def join_neighbour_baskets(
    neighbours: DataFrame, baskets: DataFrame, salt_by: str, *extra_cols: Column
) -> DataFrame:
    """Inner join each ``neighbour_id`` to its basket and the ``extra_cols`` derived from it.

    ``neighbours`` is broadcast if it is small. Otherwise the join is salted to handle skew: ties
    are broken by lowest id, so a few SMEs are neighbours of very many others.
    """
    neighbour_baskets = baskets.select(
        col("sme_id").alias("neighbour_id"), "products", "ratings", *extra_cols
    )
    if is_broadcastable(neighbours):
        return broadcast(neighbours).join(neighbour_baskets, "neighbour_id")
    return salted_join(
        neighbours, neighbour_baskets, ["neighbour_id"], salt_by=salt_by, join=hash_join
    )


def compute_co_occurrence(
    baskets: DataFrame, values: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the basket count ``n_both`` and ``dot`` product of ``values`` per co-occurring pair.

    The result is symmetric and includes the diagonal. Baskets are not exploded into product pairs:
    each batch's matrix is multiplied by its transpose, and only the partial sums are shuffled.
    """
    by = list(by)
    vectors = baskets.select(*by, "products", values.alias("values"))
    schema = baskets.select(*by).schema
    schema = schema.add("product_id", "long").add("other_product_id", "long")
    schema = schema.add("dot", "double").add("n_both", "long")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_batch_by_key(batch, by):
                yield from _compute_upper_triangle(group, by)

    upper_triangle = (
        (vectors.sortWithinPartitions(*by) if by else vectors)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy(*by, "product_id", "other_product_id")
        .agg(F.sum("dot").alias("dot"), F.sum("n_both").alias("n_both"))
    )
    pair = array("product_id", "other_product_id")
    symmetric_pairs = explode(array_distinct(array(pair, reverse(pair))))
    return upper_triangle.withColumn("pair", symmetric_pairs).select(
        *by,
        col("pair")[0].alias("product_id"),
        col("pair")[1].alias("other_product_id"),
        "dot",
        "n_both",
    )


def _split_batch_by_key(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[pa.RecordBatch]:
    keys = [to_numpy(batch[name]) for name in by]
    group_starts = {
        int(i) + 1 for key in keys for i in np.flatnonzero(key[1:] != key[:-1])
    }
    offsets = sorted({0, batch.num_rows, *group_starts})
    return (batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:]))


def _compute_upper_triangle(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[pa.RecordBatch]:
    rows = SparseRows.of(batch, "values")
    products = np.unique(rows.products)
    if len(products) > MAX_DENSE_COLUMNS and len(rows) > 1:
        for half in chunks(batch, (len(rows) + 1) // 2):
            yield from _compute_upper_triangle(half, by)
        return
    values = rows.dense(products)
    indicators = rows.with_values(np.ones(len(rows.products))).dense(products)
    dot_products = values.T @ values
    counts = indicators.T @ indicators
    row_idx, col_idx = np.nonzero(np.triu(counts))
    yield pa.record_batch(
        {
            **{name: pa.repeat(batch[name][0], len(row_idx)) for name in by},
            "product_id": products[row_idx],
            "other_product_id": products[col_idx],
            "dot": dot_products[row_idx, col_idx],
            "n_both": counts[row_idx, col_idx].astype(np.int64),
        }
    )
