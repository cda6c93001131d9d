"""Shared utilities for nearest-neighbour search.

Searches run on vectors deduplicated by a ``key`` fingerprint, so identical SMEs are only scored
once. Each tile of queries and candidates is scored as a matrix and emits only the top matches per
query. The per-tile results are then merged and joined back to the original query rows.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat,
    flatten,
    get,
    posexplode,
    sort_array,
    struct,
    when,
)

from offerloom.functions.arrays import (
    Batch,
    quantise_scores,
    to_list_array,
    to_numpy,
    ragged_indices,
)
from offerloom.functions.numeric import quantise_score
from offerloom.operators.joins import salted_join
from offerloom.operators.ranking import top_n_per_key
from offerloom.runtime import repartition_for_compute

MATCH_SCHEMA = "key binary, neighbour_id string, similarity double"
MATCH_LIST_SCHEMA = """
    key binary, matches array<struct<standing int, neighbour_id string, similarity double>>"""

# Number of similarities computed per chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 250_000

# Similarities this close may tie at nine decimals, so lower bounds are relaxed by this amount.
TIE_TOLERANCE = 2e-9

# Takes queries and candidates; returns a function from a slice of the queries to their rows of
# the similarity matrix.
SimilarityMeasure = Callable[[Batch, Batch], Callable[[slice], np.ndarray]]


def deduplicate_candidates(
    smes: DataFrame, vector_columns: Sequence[str], k: int
) -> DataFrame:
    """Return one row per ``key``, with its ``k`` lowest SME ids as ``members``.

    Ties are broken by lowest id, so no other SME with the same vector can be in any top ``k``.
    """
    members_df = top_n_per_key(
        smes.select("key", "sme_id", *vector_columns), ["key"], ["sme_id"], k
    )
    return members_df.groupBy("key", *vector_columns).agg(
        collect_list("sme_id").alias("members")
    )


def compute_similarity_lower_bounds(
    queries: Batch, candidates: Batch, measure: SimilarityMeasure, k: int
) -> np.ndarray:
    """Return a strict lower bound on each query's top ``k`` similarities over all candidates."""
    score_chunk = measure(queries, candidates)
    return np.concatenate(
        [
            _top_k_lower_bounds(score_chunk(chunk), k)
            for chunk in _chunk_queries(queries, candidates)
        ]
    )


def best_matches(
    queries: Batch,
    candidates: Batch,
    measure: SimilarityMeasure,
    k: int,
    above: float = -np.inf,
) -> pa.Table:
    """Return each query's top ``k`` members of ``candidates`` with similarity over ``above``.

    If the queries have a ``floor`` column, matches must also exceed that lower bound.
    """
    ids = pc.list_flatten(candidates["members"])
    id_ranks = to_numpy(pc.rank(ids)).astype(np.int64)
    n_members = to_numpy(pc.list_value_length(candidates["members"]))
    member_offsets = np.cumsum(n_members) - n_members
    query_bounds = (
        to_numpy(queries["floor"]) if "floor" in queries.schema.names else None
    )
    score_chunk = measure(queries, candidates)

    def match_chunk(chunk: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = score_chunk(chunk)
        lower_bounds = (
            _top_k_lower_bounds(matrix, k)
            if query_bounds is None
            else query_bounds[chunk]
        )
        flat_idx = np.flatnonzero(matrix > np.maximum(lower_bounds, above)[:, None])
        rows, columns = np.divmod(flat_idx, matrix.shape[1])
        pair_idx, positions = ragged_indices(n_members[columns])
        rows = rows[pair_idx]
        members = member_offsets[columns[pair_idx]] + positions
        scores = matrix.ravel()[flat_idx[pair_idx]]
        top_k = top_k_indices_per_row(rows, scores, id_ranks[members], k)
        return chunk.start + rows[top_k], members[top_k], scores[top_k]

    rows, members, scores = map(
        np.concatenate, zip(*map(match_chunk, _chunk_queries(queries, candidates)))
    )
    return pa.table(
        {
            "key": queries["key"].take(rows),
            "neighbour_id": ids.take(members),
            "similarity": scores,
        }
    )


def assign_neighbours(
    queries_df: DataFrame, matches_df: DataFrame, k: int, id_column: str
) -> DataFrame:
    """Join each query to its key's top ``k`` matches as ``rank, neighbour_id, similarity``.

    When ``id_column`` is ``sme_id``, self-matches are excluded, so ``matches_df`` must include
    the top ``k + 1`` matches for each key.
    """
    order_by = [quantise_score(col("similarity")).desc(), "neighbour_id"]
    ranked_df = top_n_per_key(
        matches_df, ["key"], order_by, k + (id_column == "sme_id")
    )
    sorted_matches = sort_array(
        collect_list(struct("rank", "neighbour_id", "similarity"))
    )
    lists_df = ranked_df.groupBy("key").agg(sorted_matches.alias("matches"))
    return explode_neighbour_lists(
        _join_match_lists(queries_df, lists_df, k, id_column)
    )


def build_match_lists(
    keys: pa.ChunkedArray, rows: np.ndarray, ids: pa.Array, similarities: np.ndarray
) -> pa.Table:
    """Group matches into one list per key.

    ``rows`` indexes into ``keys`` and must be sorted. Similarities must not exceed 1.
    """
    sort_key = -quantise_scores(similarities).astype(np.int32)
    fields = {"standing": sort_key, "neighbour_id": ids, "similarity": similarities}
    matched_rows, sizes = np.unique(rows, return_counts=True)
    match_lists = to_list_array(sizes, pa.record_batch(fields).to_struct_array())
    return pa.table({"key": keys.take(matched_rows), "matches": match_lists})


def assign_neighbour_lists(
    queries_df: DataFrame, lists_df: DataFrame, k: int, id_column: str
) -> DataFrame:
    """Merge the lists from ``build_match_lists`` by key and join the top ``k`` to each query.

    Like ``assign_neighbours``, but returns array columns as ``collect_neighbour_lists`` does.
    """
    top_matches = F.slice(sort_array(flatten(collect_list("matches"))), 1, k + 1)
    merged_df = (
        repartition_for_compute(lists_df, "key")
        .groupBy("key")
        .agg(top_matches.alias("matches"))
    )
    return _join_match_lists(queries_df, merged_df, k, id_column)


def collect_neighbour_lists(neighbours_df: DataFrame) -> DataFrame:
    """Return one row per SME, with ``neighbour_ids`` and ``similarities`` arrays sorted by rank."""
    ranked = sort_array(collect_list(struct("rank", "neighbour_id", "similarity")))
    return neighbours_df.groupBy("sme_id").agg(
        ranked["neighbour_id"].alias("neighbour_ids"),
        ranked["similarity"].alias("similarities"),
    )


def explode_neighbour_lists(lists_df: DataFrame) -> DataFrame:
    """Explode neighbour arrays into one ``rank, neighbour_id, similarity`` row per neighbour."""
    other_columns = lists_df.drop("neighbour_ids", "similarities").columns
    position = col("place")
    rank = (position + 1).alias("rank")
    similarity = get("similarities", position).alias("similarity")
    exploded_df = lists_df.select(
        "*", posexplode("neighbour_ids").alias("place", "neighbour_id")
    )
    return exploded_df.select(*other_columns, rank, "neighbour_id", similarity)


def _join_match_lists(
    queries_df: DataFrame, lists_df: DataFrame, k: int, id_column: str
) -> DataFrame:
    def exclude_self_match(name: str) -> Column:
        self_pos = array_position("neighbour_ids", col(id_column)).cast("int")
        without_self = concat(
            F.slice(name, 1, self_pos - 1), F.slice(name, self_pos + 1, k)
        )
        return when(self_pos == 0, F.slice(name, 1, k)).otherwise(without_self)

    field_paths = {
        "neighbour_ids": "matches.neighbour_id",
        "similarities": "matches.similarity",
    }
    arrays_df = lists_df.select(
        "key", *[col(path).alias(name) for name, path in field_paths.items()]
    )
    joined_df = salted_join(queries_df, arrays_df, ["key"], salt_by=id_column).drop(
        "key"
    )
    if id_column != "sme_id":
        return joined_df
    return joined_df.withColumns(
        {name: exclude_self_match(name) for name in field_paths}
    )


def _chunk_queries(queries: Batch, candidates: Batch) -> list[slice]:
    chunk_size = max(1, CHUNK_CELLS // candidates.num_rows)
    return [
        slice(start, start + chunk_size)
        for start in range(0, queries.num_rows, chunk_size)
    ]


def _top_k_lower_bounds(matrix: np.ndarray, k: int) -> np.ndarray:
    if matrix.shape[1] < k:
        return np.full(len(matrix), -np.inf)
    return np.partition(matrix, -k, axis=1)[:, -k] - TIE_TOLERANCE


def top_k_indices_per_row(
    rows: np.ndarray, similarities: np.ndarray, id_ranks: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` distinct entries.

    The three sort keys are packed into one integer when they fit, which sorts faster.
    """
    scores = quantise_scores(similarities).astype(np.int64)
    sort_keys = (rows, scores.max(initial=0) - scores, id_ranks)
    dims = [int(key.max(initial=0)) + 1 for key in sort_keys]
    can_pack = math.prod(dims) < 2**63
    order = (
        np.argsort(np.ravel_multi_index(sort_keys, dims))
        if can_pack
        else np.lexsort(sort_keys[::-1])
    )
    order = order[np.diff((rows * dims[2] + id_ranks)[order], prepend=-1) != 0]
    _, positions = ragged_indices(np.bincount(rows[order]))
    return order[positions < k]
