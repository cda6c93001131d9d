"""Approximate maximum inner product search with an inverted multi-index (Babenko, Lempitsky, 2012).

Each vector is assigned to a cell defined by two centroids, one per half of the vector. Cells are
packed into equal-sized shards, and a large cell spans several. A query probes cells nearest first,
is routed only to the shards that hold them, and is scored exactly against their entries.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    mode,
    row_number,
    size,
    xxhash64,
)

from offerloom.functions.arrays import (
    chunks,
    search_sorted_ids,
    to_matrix,
    to_numpy,
    ragged_indices,
)
from offerloom.functions.hashing import explode_buckets, hash_bucket
from offerloom.llm.batches import (
    PartitionLayout,
    from_binary,
    iter_run_slices,
    to_binary,
)
from offerloom.llm.codebooks import Codebooks
from offerloom.llm.staging import broadcast_if_small
from offerloom.runtime import materialise, repartition_for_compute, create_small_df

ROWS_PER_CELL = 16
MAX_CENTROIDS = 1_024
SHARD_VALUES = 2**20
BLOCK_QUERIES = 1_024
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_SCORES_PER_BATCH = 2**22
_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell int, score double"


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    trial_queries: int = 200,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query row in ``embeddings`` (vec_id, embedding).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product ``score``. Ties
    go to the smaller id, and a query never matches itself. Centroids are fitted on at most
    ``sample_rows`` rows, but every row is indexed. The number of cells to probe is calibrated to
    reach ``recall`` on a sample of ``trial_queries`` queries that are searched exhaustively. A
    ``recall`` of 1 probes every cell and gives exact results.

    ``is_query`` may reference ``vec_id``. See ``clean_embeddings`` for which rows are valid. The
    result is empty if there are no valid rows or no queries.
    """
    vectors = materialise(clean_embeddings(embeddings))
    queries = vectors.filter(is_query)
    if queries.isEmpty():
        return create_small_df(embeddings.sparkSession, [], RESULT_SCHEMA)
    index = MultiIndex.build(vectors, sample_rows)
    depth = index.depth_for(recall, _sample_by_hash(queries, trial_queries), k)
    return index.search(queries, k, depth).drop("cell")


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, keeping the greatest if an id is duplicated.

    Drops null ids, vectors that are null, empty or all zero, vectors with a null or non-finite
    component, and vectors whose dimension differs from the most common one.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) <= sys.float_info.max)
    valid_df = embeddings.filter(is_finite & exists(vector, lambda value: value != 0))
    valid_df = valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector")
    ).dropna()
    (dimension,) = valid_df.agg(mode(size("vector"), deterministic=True)).first()
    same_dimension_df = valid_df.filter(size("vector") == lit(dimension))
    return same_dimension_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (vec_id, vector, cell) with their codebooks and cell-to-shard layout."""

    codebooks: Codebooks
    layout: PartitionLayout
    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int) -> "MultiIndex":
        """Build an index over the output of ``clean_embeddings``, which must not be empty."""
        sample = to_matrix(_sample_by_hash(vectors, sample_rows).toArrow()["vector"])
        n_centroids = min(
            math.ceil(math.sqrt(vectors.count() / ROWS_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(sample, n_centroids)

        @arrow_udf("int")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(to_matrix(batch)), pa.int32())

        entries = materialise(vectors.withColumn("cell", assign_cell("vector")))
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.n_cells, np.int64)
        cell_sizes[to_numpy(counts["cell"])] = to_numpy(counts["count"])
        return cls(
            codebooks,
            PartitionLayout(cell_sizes, max(1, SHARD_VALUES // sample.shape[1])),
            entries,
        )

    def depth_for(self, recall: float, trial_df: DataFrame, k: int) -> int:
        """Return the number of cells to probe to reach ``recall`` on a small sample of queries."""
        if recall >= 1:
            return self.codebooks.n_cells
        trial_df = materialise(trial_df)
        ground_truth = self.search(trial_df, k, self.codebooks.n_cells).toArrow()
        query_ids = to_numpy(ground_truth["query_id"])
        cells = to_numpy(ground_truth["cell"])
        depths = [
            self.codebooks.depths(
                np.array(query.vector), cells[query_ids == query.vec_id]
            )
            for query in trial_df.collect()
        ]
        return (
            math.ceil(np.quantile(np.concatenate(depths), recall)) if len(cells) else 1
        )

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return the top ``k`` entries in each query's nearest ``depth`` cells, excluding itself.

        More cells are probed if those hold too few entries.
        """
        probes = materialise(self._probes(queries, depth, k + 1))
        n_blocks = ceil(count("*") / BLOCK_QUERIES).alias("n_blocks")
        block_counts = broadcast_if_small(
            materialise(probes.groupBy("shard").agg(n_blocks))
        )
        salted_probes = probes.join(block_counts, "shard")
        salted_probes = salted_probes.withColumn(
            "block", hash_bucket("query_id", col("n_blocks"))
        )
        replicated_entries = self._sharded_entries().join(block_counts, "shard")
        replicated_entries = replicated_entries.withColumn(
            "block", explode_buckets(col("n_blocks"))
        )

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank(block, shard, k)

        left, right = [
            repartition_for_compute(df.drop("n_blocks"), "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (salted_probes, replicated_entries)
        ]
        candidates = left.cogroup(right).applyInArrow(rerank, _CANDIDATE_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score", "cell").filter(
            col("rank") <= k
        )

    def _sharded_entries(self) -> DataFrame:
        layout = self.layout

        @arrow_udf("int")
        def assign_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
            return pa.array(layout.part_of(to_numpy(cells), to_numpy(id_hashes)))

        return self.entries.withColumn(
            "shard", assign_shard("cell", xxhash64("vec_id"))
        )

    def _probes(self, queries: DataFrame, depth: int, min_entries: int) -> DataFrame:
        """Return one row per query and probed shard, with the ``cells`` to search in that shard."""
        codebooks, layout = self.codebooks, self.layout

        def select_cells(query: np.ndarray, cell_sizes: list[int]) -> np.ndarray:
            cells, n_entries = [], 0
            for n_visited, cell in enumerate(codebooks.traverse(query), 1):
                if cell_sizes[cell]:
                    cells.append(cell)
                    n_entries += cell_sizes[cell]
                if n_visited >= depth and n_entries >= min_entries:
                    break
            return np.sort(np.array(cells, np.int32))

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell_sizes = layout.sizes.tolist()
            for batch in batches:
                for row_index, query in enumerate(to_matrix(batch["query"])):
                    shards, cells = layout.parts_holding(
                        select_cells(query, cell_sizes)
                    )
                    shards, n_cells = np.unique(shards, return_counts=True)
                    probe_rows = batch.take([row_index] * len(shards))
                    probe_rows = probe_rows.append_column("shard", pa.array(shards))
                    yield probe_rows.append_column("cells", to_binary(n_cells, cells))

        query_df = queries.select(
            col("vec_id").alias("query_id"), col("vector").alias("query")
        )
        schema = "query_id long, query array<double>, shard int, cells binary"
        return repartition_for_compute(query_df, "query_id").mapInArrow(
            plan_probes, schema
        )


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, chosen and ordered by id hash."""
    id_hash = xxhash64("vec_id")
    # Oversample by 2x so that even a small sample almost certainly reaches ``max_rows``.
    fraction = (2 * max_rows + 20) / vectors.count()
    return (
        vectors.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_rows)
    )


def _rerank(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from the cells it probes in this shard."""
    shard = shard.sort_by("cell")
    ids = to_numpy(shard["vec_id"])
    cells = to_numpy(shard["cell"])
    query_ids, entry_indices, scores = [], [], []
    if block.num_rows and shard.num_rows:
        vectors = to_matrix(shard["vector"])
        # Matrix product rounding varies by position, so those scores only select a shortlist.
        tolerance = 1e-12 * np.abs(vectors).max()
        for batch in chunks(block, _SCORES_PER_BATCH // len(ids)):
            queries = to_matrix(batch["query"])
            approx_scores = _score_probed_cells(queries, batch["cells"], vectors, cells)
            for query_id, query, row in zip(
                batch["query_id"].to_pylist(), queries, approx_scores
            ):
                row[ids == query_id] = -np.inf
                kth_score = np.partition(row, -min(k, len(row)))[-min(k, len(row))]
                shortlist = np.flatnonzero(
                    (row >= kth_score - tolerance * np.abs(query).sum())
                    & (row > -np.inf)
                )
                exact_scores = np.cumsum(vectors[shortlist] * query, axis=1)[:, -1]
                top_k = np.lexsort((ids[shortlist], -exact_scores))[:k]
                query_ids += [query_id] * len(top_k)
                entry_indices += shortlist[top_k].tolist()
                scores += exact_scores[top_k].tolist()
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "vec_id": ids[entry_indices],
            "cell": cells[entry_indices],
            "score": pa.array(scores, pa.float64()),
        }
    )


def _score_probed_cells(
    queries: np.ndarray,
    encoded_cells: pa.ChunkedArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return each query's inner products with the entries in its probed cells, -inf elsewhere."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    n_probed, probed_cells = from_binary(encoded_cells, np.int32)
    starts, is_in_shard = search_sorted_ids(cells, probed_cells)
    order = np.flatnonzero(is_in_shard)[np.argsort(starts[is_in_shard])]
    query_indices = ragged_indices(n_probed)[0][order]
    starts = starts[order]
    ends = np.searchsorted(cells, cells, side="right")
    for run in iter_run_slices(starts):
        cell_slice = slice(starts[run.start], ends[starts[run.start]])
        scores[query_indices[run], cell_slice] = (
            queries[query_indices[run]] @ vectors[cell_slice].T
        )
    return scores
