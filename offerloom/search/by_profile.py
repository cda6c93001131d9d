"""Nearest-neighbour search over the profile vectors of registered SMEs."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, explode, lit

from offerloom.functions.arrays import (
    Batch,
    chunks,
    matrix_to_list_array,
    to_list_array,
    to_matrix,
    to_numpy,
)
from offerloom.functions.hashing import fingerprint
from offerloom.operators.ranking import first_row_per_key
from offerloom.operators.tiles import TileInput, apply_to_tiles
from offerloom.runtime import materialise
from offerloom.search.cells import CellTree, SimilarityMetric
from offerloom.search.matching import (
    MATCH_SCHEMA,
    best_matches,
    deduplicate_candidates,
    assign_neighbours,
    compute_similarity_lower_bounds,
)
from offerloom.sources.store import Store

CELL_SIZE = 2_048
SAMPLE_PER_CELL = 32
MAX_SAMPLE_SIZE = 250_000
ROUTING_BATCH_SIZE = 256

_SPLIT_COLUMNS = ("dimension", "threshold", "first_child")
_ROUTE_SCHEMA = "key binary, features array<double>, floor double, cells array<bigint>"


@dataclass(frozen=True)
class ProfileIndex:
    """A reusable index of all distinct SME vectors, bucketed by cell.

    If ``is_stored``, the index is partitioned by cell on disk and searches use partition pruning.
    """

    filed: DataFrame
    tree: CellTree
    k: int
    is_stored: bool = False

    @classmethod
    def build(cls, smes: DataFrame, metric: SimilarityMetric, k: int) -> "ProfileIndex":
        """Index ``sme_id, features`` for ``k``-nearest-neighbour search."""
        keyed = smes.withColumn("key", fingerprint("features"))
        vectors = materialise(deduplicate_candidates(keyed, ["features"], k + 1))
        tree = _fit_cell_tree(vectors, metric)
        return cls(materialise(_assign_cells(vectors, tree)), tree, k)

    @classmethod
    def load(cls, store: Store, metric: SimilarityMetric) -> "ProfileIndex":
        """Load the saved index, which must have been built with ``metric``."""
        nodes = store.read("profile_cells").toArrow().sort_by("node")
        bounds = [to_matrix(nodes[name]) for name in ("low", "high")]
        tree = CellTree(
            metric, *bounds, *[to_numpy(nodes[name]) for name in _SPLIT_COLUMNS]
        )
        return cls(
            store.read("profile_index"), tree, nodes["k"][0].as_py(), is_stored=True
        )

    def save(self, store: Store) -> None:
        """Write the vectors partitioned by cell, and the cell tree as one row per node."""
        tree, n_nodes = self.tree, len(self.tree.low)
        nodes = {"node": np.arange(n_nodes), "k": np.full(n_nodes, self.k)}
        nodes |= {
            "low": matrix_to_list_array(tree.low),
            "high": matrix_to_list_array(tree.high),
        }
        nodes |= {name: getattr(tree, name) for name in _SPLIT_COLUMNS}
        store.write("profile_index", self.filed, partition_by=["bucket"])
        store.write(
            "profile_cells", store.spark.createDataFrame(pa.table(nodes)).coalesce(1)
        )

    def nearest(
        self, query_df: DataFrame, id_col: str, radius_share: float = 1.0
    ) -> DataFrame:
        """Find the ``k`` SMEs most similar to the ``features`` of each row, keyed by ``id_col``.

        A vector's k-th best similarity within its own cell is a lower bound on its true k-th best,
        and cells that cannot hold a better match are pruned. The result is exact unless
        ``radius_share`` is below 1.
        """
        tree, n_matches = self.tree, self.k + 1
        measure = partial(_make_similarity_fn, metric=tree.metric)
        keyed = materialise(
            _assign_cells(query_df.withColumn("key", fingerprint("features")), tree)
        )

        def plan_routes(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            lower_bounds = pa.array(
                compute_similarity_lower_bounds(queries, candidates, measure, n_matches)
            )
            with_bounds = queries.select(["key", "features"]).append_column(
                "floor", lower_bounds
            )
            batches = chunks(with_bounds, ROUTING_BATCH_SIZE)
            return pa.concat_tables(
                _route_queries(batch, tree, radius_share) for batch in batches
            )

        own_cell_queries = TileInput(
            keyed.select("key", "features", "bucket").distinct(), "key"
        )
        # An oversized cell is split into shards, each yielding a lower bound; keep the highest.
        shard_routes = apply_to_tiles(
            own_cell_queries, self._visited_by(keyed), plan_routes, _ROUTE_SCHEMA
        )
        routes = materialise(first_row_per_key(shard_routes, ["key"], [desc("floor")]))
        routed_queries = routes.select(
            "key", "features", "floor", explode("cells").alias("bucket")
        )
        match_tile = partial(best_matches, measure=measure, k=n_matches)
        index_entries = self._visited_by(routed_queries)
        matches = apply_to_tiles(
            TileInput(routed_queries, "key"), index_entries, match_tile, MATCH_SCHEMA
        )
        return assign_neighbours(
            keyed.drop("features", "bucket"), matches, self.k, id_col
        )

    def _visited_by(self, queries: DataFrame) -> TileInput:
        if not self.is_stored:
            return TileInput(self.filed, "key")
        # Safe to collect: there are fewer cells than points in the bounded sample used to fit them.
        cells = [row.bucket for row in queries.select("bucket").distinct().collect()]
        return TileInput(self.filed.filter(col("bucket").isin(cells)), "key")


def _fit_cell_tree(vectors: DataFrame, metric: SimilarityMetric) -> CellTree:
    """Fit the cell boundaries on a bounded sample. Exact search results do not depend on them."""
    n_vectors = vectors.count()
    if n_vectors == 0:
        return CellTree.fit(np.zeros((0, 1)), metric, SAMPLE_PER_CELL)
    sample_size = min(
        MAX_SAMPLE_SIZE, SAMPLE_PER_CELL * math.ceil(n_vectors / CELL_SIZE)
    )
    # Keys are uniform hashes, so filtering on a cutoff gives a deterministic sample.
    cutoff = (min(sample_size, n_vectors) * (2**64 - 1) // n_vectors).to_bytes(8, "big")
    sample_df = vectors.filter(col("key") <= lit(cutoff)).select("key", "features")
    sample = sample_df.limit(2 * MAX_SAMPLE_SIZE).toArrow().sort_by("key")
    return CellTree.fit(_to_points(sample, metric), metric, SAMPLE_PER_CELL)


def _assign_cells(rows: DataFrame, tree: CellTree) -> DataFrame:
    @arrow_udf("bigint")
    def find_cell(features: pa.Array) -> pa.Array:
        return pa.array(tree.cell_of(tree.metric.points(to_matrix(features))))

    return rows.withColumn("bucket", find_cell("features"))


def _route_queries(queries: pa.Table, tree: CellTree, radius_share: float) -> pa.Table:
    lower_bounds = queries["floor"].to_numpy()
    rows, cells = tree.cells_within(
        _to_points(queries, tree.metric), lower_bounds, radius_share
    )
    return queries.append_column(
        "cells", to_list_array(np.bincount(rows, None, len(lower_bounds)), cells)
    )


def _to_points(batch: Batch, metric: SimilarityMetric) -> np.ndarray:
    return metric.points(to_matrix(batch["features"]))


def _make_similarity_fn(
    queries: Batch, candidates: Batch, metric: SimilarityMetric
) -> Callable[[slice], np.ndarray]:
    left = _to_points(queries, metric)
    right = _to_points(candidates, metric)
    return lambda row_slice: metric.similarities(left[row_slice], right)
