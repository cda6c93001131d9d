"""Ratings pivoted into an SME-by-product matrix, for tools that need wide format."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    map_from_arrays,
    size,
    sort_array,
    transform,
    try_element_at,
)

from offerloom.functions.numeric import null_to_zero, total
from offerloom.runtime import create_small_df
from offerloom.sources.store import Store

BLOCK_COLUMNS = 500


def build_matrix_rows(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Convert each basket to a dense ``ratings`` array ordered by product id; 0 means not adopted."""
    product_ids = products.agg(sort_array(collect_list("product_id"))).scalar()
    dense_ratings = transform(
        "columns", lambda product_id: null_to_zero(try_element_at("held", product_id))
    )
    n_adopted = size("held").alias("n_adopted")
    rating_maps = _to_rating_maps(baskets).withColumn("columns", product_ids)
    return rating_maps.select("sme_id", dense_ratings.alias("ratings"), n_adopted)


class StoredMatrix:
    """A wide matrix with ``sme_id`` and one column per product id, stored in column blocks.

    Each block is a table containing all rows. The ``blocks`` manifest table is written last.
    """

    def __init__(self, store: Store, name: str):
        self._store = store.inside(name)

    def replace(self, baskets: DataFrame, products: DataFrame) -> None:
        """Overwrite the matrix from materialised ``baskets``, with columns ordered by product id."""
        product_ids = (
            row.product_id for row in products.orderBy("product_id").toLocalIterator()
        )
        block_names = []
        for block in batched(product_ids, BLOCK_COLUMNS):
            rating_exprs = [
                f"coalesce(try_element_at(held, {key}L), 0d) AS `{key}`"
                for key in block
            ]
            block_names.append(f"columns-{len(block_names):05d}")
            self._store.write(
                block_names[-1],
                _to_rating_maps(baskets).selectExpr("sme_id", *rating_exprs),
            )
        self._store.write_rows("blocks", zip(block_names), "name string")

    def blocks(self) -> list[DataFrame]:
        """Return the blocks in column order."""
        return [
            self._store.read(row.name)
            for row in sorted(self._store.read("blocks").collect())
        ]

    def shape(self) -> DataFrame:
        """Return one row with the stored matrix's SME and product counts, rating sum and sparsity."""
        n_smes = 0
        n_products = 0
        n_nonzero = 0
        rating_sum = 0.0
        for block in self.blocks():
            quoted_cols = ", ".join(f"`{name}`" for name in block.columns[1:])
            nonzero_ratings = block.selectExpr(
                f"array_remove(array({quoted_cols}), 0d) AS ratings"
            )
            sums = [
                null_to_zero(F.sum(metric))
                for metric in (size("ratings"), total("ratings"))
            ]
            n_smes, block_nonzero, block_sum = nonzero_ratings.agg(
                count("*"), *sums
            ).first()
            n_products += len(block.columns) - 1
            n_nonzero += block_nonzero
            rating_sum += block_sum
        sparsity = 1 - n_nonzero / (n_smes * n_products) if n_smes else None
        schema = "n_smes bigint, n_products bigint, rating_sum double, sparsity double"
        return create_small_df(
            self._store.spark, [(n_smes, n_products, rating_sum, sparsity)], schema
        )


def _to_rating_maps(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "sme_id", map_from_arrays("products", "ratings").alias("held")
    )
