"""Nearest-neighbour matches with evidence: their ratings of products the query has not rated.

A tile already holds both baskets of each pair, so no basket lookup is needed afterwards.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.functions.arrays import (
    SparseRows,
    search_sorted_ids,
    to_numpy,
    ragged_indices,
    rebatch_by_key,
)
from offerloom.llm.batches import from_binary, to_binary
from offerloom.search.matching import top_k_indices_per_row
from offerloom.search.screening import ENTRIES_AT_ONCE, find_top_k_members

# Lists are packed as binary, so Spark handles each as one value instead of element by element.
EVIDENCE_SCHEMA = """
    key binary, own_mean double, n_members int, neighbour_ids binary, id_bytes binary,
    similarities binary, means binary, is_member binary, n_new binary,
    products binary, ratings binary"""
_ELEMENT_DTYPES = {
    "neighbour_ids": "u1",
    "id_bytes": "<i4",
    "similarities": "<f8",
    "means": "<f8",
    "is_member": "?",
    "n_new": "<i4",
    "products": "<i8",
    "ratings": "<f8",
}


class NeighbourEvidence(NamedTuple):
    """A batch of query rating vectors (``tastes``) and their matches.

    The other fields have one element per match, sorted by query and then by rank. ``is_member`` is
    true if the match has the same rating vector as the query. ``news`` holds its ratings of the
    products that the query has not rated, and ``mean`` is the mean of all its ratings.
    """

    tastes: pa.Table
    row: np.ndarray
    rank: np.ndarray
    neighbour_id: pa.Array
    similarity: np.ndarray
    mean: np.ndarray
    is_member: np.ndarray
    news: SparseRows


def best_advice(
    queries: pa.Table, candidates: pa.Table, k: int, bonus: float
) -> pa.Table:
    """Return a tile's ``find_top_k_members`` matches with evidence, one row per matched query."""
    rows, members, similarities = find_top_k_members(queries, candidates, k, bonus)
    columns = ragged_indices(to_numpy(pc.list_value_length(candidates["members"])))[0][
        members
    ]
    query_ratings = SparseRows.of(queries)
    candidate_ratings = SparseRows.of(candidates)
    new_ratings = _sparse_row_difference(
        query_ratings, rows, candidate_ratings, columns
    )
    self_columns = to_numpy(
        pc.index_in(queries["key"], candidates["key"]).fill_null(-1)
    )
    matched, sizes = np.unique(rows, return_counts=True)
    n_new_ratings = np.bincount(rows, new_ratings.sizes)[matched]
    ids = pc.list_flatten(candidates["members"]).combine_chunks().take(members)
    id_lengths = to_numpy(pc.binary_length(ids))
    id_buffer = np.frombuffer(ids.buffers()[2] or b"", np.uint8, id_lengths.sum())
    lists = {
        "neighbour_ids": (np.bincount(rows, id_lengths)[matched], id_buffer),
        "id_bytes": (sizes, id_lengths),
        "similarities": (sizes, similarities),
        "means": (sizes, candidate_ratings.means[columns]),
        "is_member": (sizes, columns == self_columns[rows]),
        "n_new": (sizes, new_ratings.sizes),
        "products": (n_new_ratings, new_ratings.products),
        "ratings": (n_new_ratings, new_ratings.values),
    }
    return pa.table(
        {
            "key": queries["key"].take(matched),
            "own_mean": query_ratings.means[matched],
            "n_members": queries["n_members"].take(matched),
        }
        | {
            name: to_binary(
                lengths.astype(np.int64),
                values.astype(_ELEMENT_DTYPES[name], copy=False),
            )
            for name, (lengths, values) in lists.items()
        }
    )


def merge_evidence(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[NeighbourEvidence]:
    """Yield each query's top ``k`` matches over all tiles from key-sorted ``best_advice`` rows."""
    for lists, n_lists in rebatch_by_key(batches, ["key"]):
        sizes, values = zip(
            *(
                from_binary(lists[name], dtype)
                for name, dtype in _ELEMENT_DTYPES.items()
            )
        )
        id_buffer, id_lengths, similarities, means, is_member, *new_ratings = values
        ids = to_binary(id_lengths, id_buffer).view(pa.string())
        rows = np.repeat(ragged_indices(n_lists)[0], sizes[1])
        top_k = top_k_indices_per_row(
            rows, similarities, to_numpy(pc.rank(ids)).astype(np.int64), k
        )
        yield NeighbourEvidence(
            lists.select(["key", "own_mean", "n_members"]).take(np.cumsum(n_lists) - 1),
            rows[top_k],
            ragged_indices(np.bincount(rows[top_k]))[1] + 1,
            ids.take(top_k),
            similarities[top_k],
            means[top_k],
            is_member[top_k],
            SparseRows(*new_ratings).pick(top_k),
        )


def _sparse_row_difference(
    queries: SparseRows, rows: np.ndarray, candidates: SparseRows, columns: np.ndarray
) -> SparseRows:
    """Return, for each pair, the candidate's entries for products that the query has not rated.

    ``rows`` indexes ``queries`` and must be sorted; ``columns`` indexes ``candidates``.
    """
    if not len(rows):
        return candidates.pick(columns)
    products, query_codes = np.unique(queries.products, return_inverse=True)
    codes, is_known = search_sorted_ids(products, candidates.products)
    codes = np.where(is_known, codes, len(products))
    width = len(products) + 1
    encoded_queries = SparseRows(queries.sizes, query_codes, queries.values)
    encoded_candidates = SparseRows(candidates.sizes, codes, np.arange(len(codes)))
    chunk_ids = (rows * width + np.cumsum(candidates.sizes[columns])) // ENTRIES_AT_ONCE
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    results = []
    for row_chunk, column_chunk in zip(
        np.split(rows, split_points), np.split(columns, split_points)
    ):
        left = encoded_queries.take(slice(row_chunk[0], row_chunk[-1] + 1))
        right = encoded_candidates.pick(column_chunk)
        is_unrated = np.ones(len(left) * width, bool)
        is_unrated[left.owners * width + left.products] = False
        difference = right.only(
            is_unrated[
                np.repeat((row_chunk - row_chunk[0]) * width, right.sizes)
                + right.products
            ]
        )
        results.append((difference.sizes, difference.values))
    sizes, entry_indices = map(np.concatenate, zip(*results))
    return SparseRows(
        sizes, candidates.products[entry_indices], candidates.values[entry_indices]
    )
