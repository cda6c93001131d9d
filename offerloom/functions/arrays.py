"""Helpers for converting and processing Arrow batches and NumPy arrays inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.functions.numeric import SCORE_DECIMALS

Batch = pa.Table | pa.RecordBatch

# Sparse rows are multiplied as dense blocks with at most this many product columns.
MAX_DENSE_COLUMNS = 512


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = to_numpy(pc.list_flatten(column))
    return values.reshape(len(column), len(values) // len(column))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def quantise_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to integer units of 1e-9; the NumPy equivalent of ``numeric.quantise_score``."""
    return np.floor(scores * 10.0**SCORE_DECIMALS + 0.5)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute element-wise binary cross-entropy between logits and targets in 0..1."""
    return np.logaddexp(0, logits) - targets * logits


def seeded_normal_by_id(ids: np.ndarray, seed: int, size: int) -> np.ndarray:
    """Sample a standard normal vector per id, determined only by the seed and that id."""
    rngs = (np.random.default_rng([seed, key % 2**64]) for key in ids.tolist())
    return np.array([rng.normal(size=size) for rng in rngs]).reshape(len(ids), size)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's row index and in-row position for a ragged array with these row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(sizes) - sizes)[row_indices],
    )


def search_sorted_ids(
    ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion points of ``query_ids`` in the sorted ``ids``, and a mask of matches."""
    if len(query_ids) and query_ids.dtype == np.int64:
        low = int(query_ids.min())
        high = int(query_ids.max())
        if 4 * (high - low + 1) < len(query_ids):
            # For many values in a narrow range, search the range once and use it as a lookup table.
            (positions, found), offsets = (
                search_sorted_ids(ids, low + np.arange(high - low + 1)),
                query_ids - low,
            )
            return positions[offsets], found[offsets]
    positions = np.searchsorted(ids, query_ids)
    return positions, (positions < len(ids)) & (
        np.append(ids, 0)[positions] == query_ids
    )


def chunks(batch: Batch, n_rows: int) -> Iterator[Batch]:
    """Yield consecutive slices of at most ``n_rows`` rows, with a minimum slice size of one."""
    step = max(1, n_rows)
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of exactly ``n_rows``; the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        split_index = table.num_rows - table.num_rows % n_rows
        yield from chunks(table.slice(0, split_index), n_rows)
        buffer = [
            remainder
            for remainder in table.slice(split_index).to_batches()
            if remainder.num_rows
        ]
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete key groups, with the group sizes, from input sorted by ``keys``."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        key_codes = [
            table[key].combine_chunks().dictionary_encode("encode").indices
            for key in keys
        ]
        group_ends = (
            np.flatnonzero(np.diff(list(map(to_numpy, key_codes))).any(axis=0)) + 1
        )
        if len(group_ends):
            yield table.slice(0, group_ends[-1]), np.diff(group_ends, prepend=0)
        buffer = table.slice(group_ends.max(initial=0)).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer), np.array([sum(map(len, buffer))])


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix of (product, value) entries; ``sizes`` holds each row's entry count."""

    sizes: np.ndarray
    products: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: Batch, values_col: str = "ratings") -> "SparseRows":
        """Build sparse rows from the parallel list columns ``products`` and ``values_col``."""
        return cls(
            to_numpy(pc.list_value_length(batch["products"])).astype(np.int64),
            to_numpy(pc.list_flatten(batch["products"])),
            to_numpy(pc.list_flatten(batch[values_col])),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each entry within its row."""
        return np.arange(len(self.products)) - self.starts[self.owners]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each row."""
        return np.sqrt(np.bincount(self.owners, self.values**2, len(self)))

    @cached_property
    def means(self) -> np.ndarray:
        """The mean value of each row; all rows must be non-empty."""
        return np.bincount(self.owners, self.values, len(self)) / self.sizes

    def with_values(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the same sparsity pattern and new values."""
        return replace(self, values=values)

    def unit_length(self) -> "SparseRows":
        """Return a copy with each row L2-normalised."""
        return self.with_values(self.values / self.lengths[self.owners])

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix over the sorted product ids ``columns``, dropping all others."""
        col_indices, found = search_sorted_ids(columns, self.products)
        matrix = np.zeros(
            (len(self), len(columns)), np.result_type(self.values, np.float32)
        )
        matrix[self.owners[found], col_indices[found]] = self.values[found]
        return matrix

    def take(self, rows: slice) -> "SparseRows":
        """Return a contiguous slice of rows, which must be non-empty."""
        sizes = self.sizes[rows]
        entries = slice(self.starts[rows][0], self.starts[rows][0] + sizes.sum())
        return SparseRows(sizes, self.products[entries], self.values[entries])

    def pick(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in that order."""
        sizes = self.sizes[row_indices]
        shifts = self.starts[row_indices] - (np.cumsum(sizes) - sizes)
        entries = np.repeat(shifts, sizes) + np.arange(sizes.sum())
        return SparseRows(sizes, self.products[entries], self.values[entries])

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Filter the entries by a boolean ``mask``, preserving the number of rows."""
        sizes = np.bincount(self.owners[mask], minlength=len(self))
        return SparseRows(sizes, self.products[mask], self.values[mask])

    def dot_products(self, other: "SparseRows") -> Callable[[slice], np.ndarray]:
        """Return a function that maps a row slice to its dot products with all ``other`` rows."""
        shared_products = np.intersect1d(self.products, other.products)
        if len(shared_products) <= MAX_DENSE_COLUMNS:
            left = self.dense(shared_products)
            right = other.dense(shared_products).T
            return lambda rows: left[rows] @ right

        def multiply_blockwise(rows: slice) -> np.ndarray:
            subset = self.take(rows)
            columns = np.intersect1d(subset.products, shared_products)
            blocks = np.array_split(columns, len(columns) // MAX_DENSE_COLUMNS + 1)
            return sum(subset.dense(block) @ other.dense(block).T for block in blocks)

        return multiply_blockwise

    def by_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group rows by size, yielding each group's row indices and a matrix of entry offsets."""
        for size in np.unique(self.sizes):
            row_indices = np.flatnonzero(self.sizes == size)
            yield row_indices, self.starts[row_indices, None] + np.arange(size)
