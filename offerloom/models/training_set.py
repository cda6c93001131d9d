"""Training data layout: ratings are sharded by SME, and all shards share the small product set.

This avoids skew from popular products: each shard computes partial sums per product, so only those
aggregates are transferred and a product's ratings never end up in a single partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from offerloom.functions.arrays import to_list_array, to_numpy, rebatch_by_key
from offerloom.models.rating_model import ensure_fold_column
from offerloom.operators.joins import collect_if_small
from offerloom.runtime import materialise, run_concurrently, shard_count

# Maximum number of values a task may send or receive across all products (32 MB).
MAX_SHARED_VALUES = 4_000_000

_BASKET_KEYS = ["sme_id", "fold"]


@dataclass(frozen=True)
class TrainingSet:
    """Ratings by ``fold``. ``product_ids`` is sorted, or None if there are too many to broadcast.

    ``baskets`` has one row per SME and fold, in ``n_shards`` partitions, and is materialised.
    """

    ratings: DataFrame
    baskets: DataFrame
    means: dict[int, float]
    n_shards: int
    product_ids: np.ndarray | None

    @classmethod
    def of(cls, ratings: "DataFrame | TrainingSet") -> "TrainingSet":
        """Build a training set; ``ratings`` is read several times and should be materialised."""
        if isinstance(ratings, cls):
            return ratings
        ratings = ensure_fold_column(ratings)
        fold_stats, products = run_concurrently(
            ratings.groupBy("fold").agg(count("*"), avg("rating")).collect,
            lambda: collect_if_small(ratings.select("product_id").distinct()),
        )
        n_shards = shard_count(
            ratings.sparkSession, sum(n_ratings for _, n_ratings, _ in fold_stats)
        )
        return cls(
            ratings,
            materialise(_build_baskets(ratings, n_shards)),
            {fold: mean for fold, _, mean in fold_stats},
            n_shards,
            None if products is None else np.sort(to_numpy(products["product_id"])),
        )

    @property
    def shape(self) -> tuple[int, int]:
        """``(n_folds, n_products)``, the leading dimensions of every shared array."""
        return max(self.means) + 1, len(self.product_ids)

    def can_share(self, values_per_product: int) -> bool:
        """Return whether there are products and their values fit within ``MAX_SHARED_VALUES``."""
        if self.product_ids is None or not self.means:
            return False
        n_folds, n_products = self.shape
        return n_folds * n_products * values_per_product <= MAX_SHARED_VALUES

    def product_table(
        self, n_ratings: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> DataFrame:
        """Build a DataFrame of rated products from shared arrays flattened in fold-major order."""
        n_folds, n_products = self.shape
        table = pa.table(
            {
                "fold": np.repeat(np.arange(n_folds, dtype=np.int32), n_products),
                "product_id": np.tile(self.product_ids, n_folds),
                "n_ratings": n_ratings.astype(np.int64),
                **columns,
            }
        )
        return self.ratings.sparkSession.createDataFrame(
            table.filter(n_ratings > 0)
        ).coalesce(1)


def _build_baskets(ratings: DataFrame, n_shards: int) -> DataFrame:
    """Group ratings into baskets by sorting, which avoids an in-memory list per basket."""
    value_cols = [col("product_id").cast("long"), col("rating").cast("double")]
    shards = ratings.select(*_BASKET_KEYS, *value_cols).repartition(n_shards, "sme_id")
    key_ddl = shards.select(_BASKET_KEYS).schema.toDDL()
    schema = f"{key_ddl}, products array<bigint>, ratings array<double>"
    return shards.sortWithinPartitions(*shards.columns).mapInArrow(
        _group_into_baskets, schema
    )


def _group_into_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, group_sizes in rebatch_by_key(batches, _BASKET_KEYS):
        baskets = rows.select(_BASKET_KEYS).take(np.cumsum(group_sizes) - 1)
        for list_col, value_col in (("products", "product_id"), ("ratings", "rating")):
            baskets = baskets.append_column(
                list_col, to_list_array(group_sizes, rows[value_col].combine_chunks())
            )
        yield from baskets.to_batches()
