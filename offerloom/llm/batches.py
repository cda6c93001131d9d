"""Utilities for partitioning and batching the input of Python tasks into bounded sizes."""

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from offerloom.functions.arrays import to_numpy, ragged_indices
from offerloom.runtime import get_task_count


def group_by_partition_id(
    df: DataFrame, partition_col: str, one_per: str | None = None
) -> GroupedData:
    """Group by the integer ids of similarly sized partitions, assigned to tasks round-robin.

    If ``one_per`` is given, the rows of each group are deduplicated on that column.
    """
    partitioned_df = df.repartitionById(get_task_count(df.sparkSession), partition_col)
    return (
        partitioned_df.dropDuplicates([partition_col, one_per])
        if one_per
        else partitioned_df
    ).groupBy(partition_col)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal elements in ``values``."""
    if len(values):
        boundaries = [
            0,
            *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
            len(values),
        ]
        yield from (slice(start, stop) for start, stop in pairwise(boundaries))


def portions(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices with under ``max_bytes`` of ``column``, excluding their last row.

    Releases unused memory after the last slice, since an idle worker would otherwise retain it.
    """
    sizes = to_numpy(pc.binary_length(batch[column])).astype(np.int64)
    yield from (
        batch[run] for run in iter_run_slices((np.cumsum(sizes) - sizes) // max_bytes)
    )
    release_unused_memory()


def release_unused_memory() -> None:
    """Return freed memory to the OS, which neither Arrow nor glibc does automatically."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition that is sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for run in iter_run_slices(to_numpy(batch[key])):
            if buffered and buffered[0][key][0] != batch[key][run.start]:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[run])
    if buffered:
        yield pa.Table.from_batches(buffered)


def to_binary(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode ``values`` as lists of the given sizes, in raw bytes that Spark can copy in bulk."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_binary`` into its list sizes and flattened values."""
    sizes = (
        to_numpy(pc.binary_length(column)).astype(np.int64) // np.dtype(dtype).itemsize
    )
    return sizes, np.frombuffer(b"".join(to_numpy(column)), dtype)


@dataclass(frozen=True)
class PartitionLayout:
    """Maps keys 0, 1, ... to contiguous ranges of ``sizes``, in partitions of ``part_size``.

    Small keys share a partition and a hot key spans many, so partitions are balanced despite skew.
    """

    sizes: np.ndarray
    part_size: int

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each key."""
        return np.cumsum(self.sizes) - self.sizes

    def part_of(self, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each row's partition id, from its key and a hash that salts it within the key."""
        return (
            (self.starts[keys] + hashes % self.sizes[keys]) // self.part_size
        ).astype(np.int32)

    def parts_holding(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (partition id, key) pair in which the non-empty ``keys`` may have rows."""
        first_partition = self.starts[keys] // self.part_size
        last_partition = (self.starts[keys] + self.sizes[keys] - 1) // self.part_size
        key_indices, offsets = ragged_indices(last_partition - first_partition + 1)
        return (first_partition[key_indices] + offsets).astype(np.int32), keys[
            key_indices
        ]
