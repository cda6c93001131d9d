"""Exact, batched BM25 search over all unused documents.

Each task scans its index partition shard by shard and scores the queries in single-topic blocks.
A query skips a shard only if every document's weight (its score upper bound) is below the query's
current top-k threshold. The per-task hits are merged per block with a tree reduction.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from offerloom.functions.arrays import ragged_indices
from offerloom.llm.batches import (
    release_unused_memory,
    iter_run_slices,
    iter_sorted_groups,
)
from offerloom.llm.bm25 import CorpusStatistics, Postings
from offerloom.llm.index_shards import Shard, build_index, part_of

FAN_IN = 8
BLOCK_QUERIES = 512

# Lower than any BM25 score, so excluded documents rank last.
EXCLUDED_SCORE = -1.0

HIT_DTYPE = np.dtype(
    [
        ("query", "<i4"),
        ("size", "<u4"),
        ("score", "<f8"),
        ("twin", "<i8"),
        ("number", "<i8"),
    ]
)
_HITS_SCHEMA = "block int, n_hits long, hits binary"
# A partition's initial quota exceeds its expected hit count by this many standard deviations.
_MARGIN_STD_DEVS = 5


class Query(NamedTuple):
    """An optional seed document number supplying the terms, and the duplicate keys to rank last."""

    seed: int | None
    shunned: Sequence[int]


@dataclass(frozen=True)
class CorpusSearch:
    """BM25 search over materialised ``rows``.

    Each row has a contiguous ``number``, token ``ids`` and, for duplicates, a ``twin`` key.
    """

    rows: DataFrame
    dtype: np.dtype
    statistics: CorpusStatistics
    index: DataFrame
    n_parts: int

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        dtype: np.dtype,
        statistics: CorpusStatistics,
        shard_tokens: int,
    ) -> "CorpusSearch":
        """Build a reusable index of ``rows`` with one partition per core."""
        n_partitions = rows.sparkSession.sparkContext.defaultParallelism
        index = build_index(rows, dtype, statistics, n_partitions, shard_tokens)
        return cls(rows, dtype, statistics, index, n_partitions)

    def best_unused(
        self, queries: Sequence[Query], is_used: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return each query's top ``depth`` hits, breaking ties by ``twin``, then ``number``.

        The top hits are spread evenly across partitions, so each partition returns only a quota.
        If a partition's entire quota makes the result, it may hold more top hits, and the query
        is retried at full depth.
        """
        expected_hits = depth / self.n_parts
        quota = min(
            depth,
            math.ceil(
                expected_hits + _MARGIN_STD_DEVS * (math.sqrt(expected_hits) + 1)
            ),
        )
        results = self._search(queries, is_used, depth, quota)
        if quota < depth:
            partition_counts = [
                np.bincount(part_of(hits["number"], self.n_parts)) for hits in results
            ]
            if retry_indices := [
                i for i, counts in enumerate(partition_counts) if quota in counts
            ]:
                retry_results = self._search(
                    [queries[i] for i in retry_indices], is_used, depth, depth
                )
                for i, hits in zip(retry_indices, retry_results):
                    results[i] = hits
        return results

    def _search(
        self, queries: Sequence[Query], used_mask: np.ndarray, depth: int, quota: int
    ) -> list[np.ndarray]:
        """Return each query's top ``depth`` hits, taking at most ``quota`` from each partition."""
        seeds = self._seeds([query.seed for query in queries])
        blocks = _group_seeds_into_blocks(seeds)
        query_blocks = [
            [(seeds[i][1], queries[i].shunned) for i in block] for block in blocks
        ]
        sc = self.index.sparkSession.sparkContext
        broadcast = sc.broadcast(
            (query_blocks, np.packbits(used_mask), self.statistics)
        )
        dtype = self.dtype
        block_sizes = [len(block) for block in blocks]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_blocks, used_bitmap, statistics = broadcast.value
            is_used = np.unpackbits(used_bitmap).view(bool)
            block_hits = search_shards(
                Shard.all_of(batches), query_blocks, is_used, dtype, statistics, quota
            )
            yield from (
                _serialise_hits(block, hits) for block, hits in enumerate(block_hits)
            )
            release_unused_memory()

        def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in iter_sorted_groups(batches, "block"):
                block = group["block"][0].as_py()
                top_k = _TopKHits(block_sizes[block], depth)
                for row in group.to_pylist():
                    top_k.add(_unpacked(row["n_hits"], row["hits"]))
                yield _serialise_hits(block, top_k.kept())

        hits_df = self.index.mapInArrow(search_partition, _HITS_SCHEMA)
        n_lists = self.n_parts
        while n_lists > 1:
            n_lists = math.ceil(n_lists / FAN_IN)
            # A block's hit lists occupy consecutive partitions, starting at the block's number.
            offset = (
                pmod(spark_partition_id() - col("block"), lit(self.n_parts)) % n_lists
            )
            routed_df = hits_df.withColumn("to", col("block") + offset)
            routed_df = routed_df.repartitionById(
                self.n_parts, "to"
            ).sortWithinPartitions("block")
            hits_df = routed_df.mapInArrow(merge_hits, _HITS_SCHEMA)
        merged_rdd = hits_df.rdd
        rows, hits_by_query = merged_rdd.collect(), {}
        # Back-to-back searches create shuffle files faster than Spark cleans them up on its own.
        merged_rdd.cleanShuffleDependencies()
        broadcast.destroy()
        while rows:
            block, n_hits, compressed = rows.pop()
            query_indices = blocks[block]
            hits_by_query.update(
                zip(
                    query_indices,
                    _rank_hits(_unpacked(n_hits, compressed), len(query_indices)),
                )
            )
        release_unused_memory()
        return [hits_by_query[i] for i in range(len(queries))]

    def _seeds(self, seeds: Sequence[int | None]) -> list[tuple[int, bytes]]:
        """Look up the topic and distinct terms of each seed document."""
        dtype, seed_numbers = self.dtype, np.array(
            [seed for seed in seeds if seed is not None], np.int64
        )
        seed_numbers = np.append(np.sort(seed_numbers), self.statistics.n_documents)

        def look_up_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in Shard.all_of(batches):
                numbers = shard.documents["number"]
                is_seed = (
                    seed_numbers[np.searchsorted(seed_numbers, numbers)] == numbers
                )
                if is_seed.any():
                    terms = shard.term_lists(is_seed, dtype)
                    columns = [
                        numbers[is_seed],
                        np.full(len(terms), shard.topic),
                        terms,
                    ]
                    yield pa.record_batch(columns, ["number", "topic", "terms"])

        rows = self.index.mapInArrow(
            look_up_seeds, "number long, topic long, terms binary"
        ).collect()
        seeds_by_number = {number: (topic, terms) for number, topic, terms in rows}
        return [seeds_by_number.get(seed, (0, b"")) for seed in seeds]


def search_shards(
    shards: Iterator[Shard],
    query_blocks: Sequence[Sequence[tuple[bytes, Sequence[int]]]],
    is_used: np.ndarray,
    dtype: np.dtype,
    statistics: CorpusStatistics,
    depth: int,
) -> Iterator[np.ndarray]:
    """Return the top ``depth`` unused hits of every query, as one array per block.

    Each query is a (terms, excluded duplicate keys) pair.
    """
    blocks = [
        _Block(queries, dtype, len(statistics.frequencies), depth)
        for queries in query_blocks
    ]
    for shard in shards:
        min_threshold = min(block.best.floors.min() for block in blocks)
        is_candidate = ~is_used[shard.documents["number"]] & (
            shard.documents["weight"] >= min_threshold
        )
        if is_candidate.any():
            documents = shard.documents[is_candidate]
            postings = shard.postings(is_candidate, statistics)
            for block in blocks:
                block.search(documents, postings)
    return (block.best.kept() for block in blocks)


class _TopKHits:
    """Accumulates each query's top ``depth`` hits; ``floors`` holds the minimum score to qualify."""

    def __init__(self, n_queries: int, depth: int):
        self.depth = depth
        self.floors = np.full(n_queries, -np.inf)
        self._lists = [np.empty(0, HIT_DTYPE)]

    def add(self, hits: np.ndarray) -> None:
        self._lists.append(hits)
        if sum(map(len, self._lists)) >= 2 * self.depth * len(self.floors):
            self.kept()

    def kept(self) -> np.ndarray:
        """Prune to the top hits and return them unordered.

        Only hits that tie with a query's cutoff at float32 precision are fully sorted.
        """
        hits = np.frombuffer(b"".join(self._lists), HIT_DTYPE)
        query_ids = hits["query"].astype(np.int64)
        sort_keys = (query_ids << 32) - (hits["score"] - EXCLUDED_SCORE).astype(
            np.float32
        ).view(np.int32)
        counts = np.bincount(query_ids, minlength=len(self.floors))
        is_full = counts >= self.depth
        cutoffs = np.full(len(counts), np.iinfo(np.int64).max)
        cutoffs[is_full] = np.sort(sort_keys)[
            (np.cumsum(counts) - counts)[is_full] + self.depth - 1
        ]
        cutoffs = cutoffs[query_ids]
        accepted = np.flatnonzero(sort_keys < cutoffs)
        tied = np.flatnonzero(sort_keys == cutoffs)
        tied = tied[_order(hits.take(tied))]
        _, ranks = ragged_indices(np.bincount(query_ids[tied]))
        ranks = (
            ranks
            + np.bincount(query_ids[accepted], minlength=len(counts))[query_ids[tied]]
        )
        kth_hits = hits.take(tied[ranks == self.depth - 1])
        self.floors[kth_hits["query"]] = kth_hits["score"]
        self._lists = [hits.take(np.concatenate([accepted, tied[ranks < self.depth]]))]
        return self._lists[0]


class _Block:
    """A batch of queries scored together, with their running top-k hits in ``best``."""

    def __init__(
        self,
        queries: Sequence[tuple[bytes, Sequence[int]]],
        dtype: np.dtype,
        vocab_size: int,
        depth: int,
    ):
        terms, exclusions = zip(*queries)
        self.best = _TopKHits(len(queries), depth)
        self._queries = Postings.of_queries(
            [np.frombuffer(buffer, dtype) for buffer in terms], vocab_size
        )
        excluded_keys = np.array([key for keys in exclusions for key in keys], np.int64)
        query_ids, _ = ragged_indices(np.array([len(keys) for keys in exclusions]))
        self._shunned = np.sort(excluded_keys)
        self._shunners = query_ids[np.argsort(excluded_keys)]

    def search(self, documents: np.ndarray, postings: Postings) -> None:
        """Score the documents and record those that could enter a query's top k."""
        thresholds = self.best.floors
        depth = self.best.depth
        is_active = thresholds <= documents["weight"].max()
        if not is_active.any():
            return
        active_ids = np.flatnonzero(is_active)
        scores = postings.scores(self._queries, is_active)
        scores[self._shunned_cells(documents["twin"], is_active)] = EXCLUDED_SCORE
        is_hit = scores >= thresholds[active_ids, None]
        if np.count_nonzero(is_hit) > depth * len(active_ids):
            thresholds[active_ids] = np.maximum(
                thresholds[active_ids], np.partition(scores, -depth)[:, -depth]
            )
            is_hit = scores >= thresholds[active_ids, None]
        flat_indices = np.flatnonzero(is_hit)
        rows, columns = np.divmod(flat_indices, len(documents))
        hits = np.empty(len(flat_indices), HIT_DTYPE)
        hits["query"], hits["score"] = active_ids[rows], scores.take(flat_indices)
        for name in ("twin", "number", "size"):
            hits[name] = documents[name][columns]
        self.best.add(hits)

    def _shunned_cells(
        self, duplicate_keys: np.ndarray, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (active query, document) indices where the query excludes the document's key."""
        starts = np.searchsorted(self._shunned, duplicate_keys)
        doc_indices, offsets = ragged_indices(
            np.searchsorted(self._shunned, duplicate_keys, "right") - starts
        )
        query_ids = self._shunners[starts[doc_indices] + offsets]
        is_active_pair = is_active[query_ids]
        return (np.cumsum(is_active) - 1)[query_ids[is_active_pair]], doc_indices[
            is_active_pair
        ]


def _group_seeds_into_blocks(seeds: Sequence[tuple[int, bytes]]) -> list[list[int]]:
    """Group seed indices into blocks with the same topic and similar term counts."""
    topics = np.array([topic for topic, _ in seeds])
    order = np.lexsort(([len(terms) for _, terms in seeds], topics))
    return [
        block.tolist()
        for run in iter_run_slices(topics[order])
        for block in np.array_split(
            order[run], math.ceil(len(order[run]) / BLOCK_QUERIES)
        )
    ]


def _serialise_hits(block: int, hits: np.ndarray) -> pa.RecordBatch:
    """Serialise the hits, sorted by document to compress well, as many queries share documents."""
    compressed = pa.compress(
        hits.take(np.argsort(hits["number"])).tobytes(), "zstd", asbytes=True
    )
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "n_hits": [len(hits)],
            "hits": [compressed],
        }
    )


def _unpacked(n_hits: int, compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed, n_hits * HIT_DTYPE.itemsize, "zstd"), HIT_DTYPE
    )


def _order(hits: np.ndarray) -> np.ndarray:
    return np.lexsort((hits["number"], hits["twin"], -hits["score"], hits["query"]))


def _rank_hits(hits: np.ndarray, n_queries: int) -> list[np.ndarray]:
    """Split the hits by query and sort each group by descending score."""
    hits = hits.take(np.argsort(hits["query"]))
    hits_by_query = np.split(
        hits, np.searchsorted(hits["query"], np.arange(1, n_queries))
    )
    return [query_hits.take(_order(query_hits)) for query_hits in hits_by_query]
