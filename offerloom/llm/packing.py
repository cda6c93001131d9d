"""Pack related documents into training sequences using lexical retrieval.

The first document in a window is its seed. The window is filled with the unused documents from the
whole corpus that BM25 ranks highest for that seed. The document that overflows the window is split
and becomes the seed of the next one.

A corpus that fits in one index shard is packed as a single chain of windows in one task. A larger
corpus is packed in many lanes (parallel chains), whose seeds search all shards together and then
select documents in turn. Once every document is placed, the lanes' partial windows are
concatenated, so only the last sequence can be incomplete. Each seed is scored against every unused
document that could rank highest, so the cost is quadratic in the corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)

from offerloom.functions.arrays import to_numpy, ragged_indices
from offerloom.llm.batches import (
    group_by_partition_id,
    from_binary,
    portions,
    to_binary,
)
from offerloom.llm.bm25 import CorpusStatistics, InvertedIndex, count_terms
from offerloom.llm.retrieval import EXCLUDED_SCORE, CorpusSearch, Query
from offerloom.llm.tokens import Vocabulary, tokenise
from offerloom.operators.totals import sum_of_batches
from offerloom.runtime import materialise, create_small_df

BATCH_BYTES = 2**19
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = """
    doc_id long, row_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""

LANE_WINDOWS = 32
MAX_LANES = 4_096
MIN_DEPTH = 128
HITS_AT_ONCE = 2**19
PLACEMENTS_PER_BATCH = 2**17

# Extra tokens counted per document when sizing a shard, which caps the documents per shard.
_DOCUMENT_OVERHEAD = 64
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_NULL_DUPLICATE_KEY = 2**63 - 1
_PLACEMENT_DTYPE = np.dtype([("number", "<i8"), ("lane", "<i8"), ("position", "<i8")])


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and index shard size, both in tokens."""

    window: int = 2_048
    shard_tokens: int = 2**21


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise documents, split the token ids into pieces, and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, ``row_id``, ``start`` within the document, ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence. A null or empty text yields only the end token, and a long text spans as many
    sequences as needed. Null ids are packed like any other. Duplicate rows are all packed, are
    distinguished by ``row_id``, and share a window only when no other documents remain. Score ties
    go to the smaller id, and empty input returns no rows.
    """
    rows = tokenise(documents, vocabulary).select(
        col("doc_id").cast("long"), monotonically_increasing_id().alias("row_id"), "ids"
    )
    rows = materialise(rows)
    if rows.isEmpty():
        return create_small_df(documents.sparkSession, [], PIECE_SCHEMA)
    dtype = vocabulary.dtype
    statistics = _compute_corpus_statistics(rows, vocabulary)

    effective_tokens = statistics.n_tokens + _DOCUMENT_OVERHEAD * statistics.n_documents
    pack = (
        _pack_in_one_task
        if effective_tokens <= packing.shard_tokens
        else _pack_in_lanes
    )
    return pack(rows, dtype, statistics, packing)


def build_padded_sequences(
    pieces: DataFrame, window: int, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training sequences with ``sequence_id``, ``n_tokens`` and ``ids``.

    Each sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.reduce(
            ordered_ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
    )
    padded = rpad(
        "ids",
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def order_by_retrieval(
    index: InvertedIndex,
    sizes: np.ndarray,
    duplicate_keys: np.ndarray,
    packing: PackingConfig,
) -> list[int]:
    """Return document indices in packing order; duplicates have equal ``duplicate_keys``."""
    lengths = sizes.tolist()
    used_mask = np.zeros(len(lengths))
    order, n_placed_tokens = [], 0

    def place_document(document: int) -> None:
        nonlocal n_placed_tokens
        order.append(document)
        used_mask[document] = -np.inf
        n_placed_tokens += lengths[document]

    while len(order) < len(lengths):
        if n_placed_tokens % packing.window == 0:
            place_document(int(used_mask.argmax()))
            continue
        window_end = n_placed_tokens + -n_placed_tokens % packing.window
        scores = index.scores(order[-1]) + used_mask
        while n_placed_tokens < window_end and len(order) < len(lengths):
            is_duplicate = duplicate_keys == duplicate_keys[order[-1]]
            scores[is_duplicate] = used_mask[is_duplicate] - 1
            place_document(int(scores.argmax()))
    return order


def _compute_corpus_statistics(
    rows: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    dtype, n_ids = vocabulary.dtype, vocabulary.n_ids

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(n_ids + 2)
        for chunk in portions(batch, "ids", BATCH_BYTES):
            sizes, ids = from_binary(chunk["ids"], dtype)
            totals[:n_ids] += np.bincount(count_terms(sizes, ids)[1], minlength=n_ids)
            totals[n_ids:] += len(sizes), len(ids)
        return totals

    totals = sum_of_batches(
        rows.select("ids"), rows.rdd.getNumPartitions(), compute_batch_totals
    )
    return CorpusStatistics(totals[:n_ids], int(totals[-2]), int(totals[-1]))


def _pack_in_one_task(
    rows: DataFrame,
    dtype: np.dtype,
    statistics: CorpusStatistics,
    packing: PackingConfig,
) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("row_id", "ascending")])
        sizes, ids = from_binary(shard["ids"], dtype)
        duplicate_keys = to_numpy(pc.rank(shard["doc_id"], tiebreaker="dense"))
        order = order_by_retrieval(
            InvertedIndex(sizes, ids, statistics), sizes, duplicate_keys, packing
        )
        lane_ids = np.zeros_like(sizes)
        starts = np.cumsum(sizes[order]) - sizes[order]
        lane_sizes = np.array([len(ids)])
        return _split_into_pieces(
            shard.take(order), lane_ids, starts, lane_sizes, dtype, packing.window
        )

    return group_by_partition_id(
        rows.withColumn("shard", lit(0)), "shard"
    ).applyInArrow(pack_shard, PIECE_SCHEMA)


def _pack_in_lanes(
    rows: DataFrame,
    dtype: np.dtype,
    statistics: CorpusStatistics,
    packing: PackingConfig,
) -> DataFrame:
    spark, window = rows.sparkSession, packing.window
    rows = _add_row_numbers(rows).withColumn(
        "twin", coalesce("doc_id", lit(_NULL_DUPLICATE_KEY))
    )
    corpus_df = rows.select("number", "twin", "ids")
    search = CorpusSearch.over(corpus_df, dtype, statistics, packing.shard_tokens)
    n_seeds = min(statistics.n_documents, statistics.n_tokens / window)
    lanes = [
        _Lane(n, window)
        for n in range(min(MAX_LANES, math.ceil(n_seeds / LANE_WINDOWS)))
    ]
    placement_dfs = [
        materialise(spark.createDataFrame(table).coalesce(1))
        for table in _batch_placements(_places(search, lanes))
    ]
    lane_sizes = np.array([lane.n_tokens for lane in lanes])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch, "ids", BATCH_BYTES):
                lane_ids = to_numpy(chunk["lane"])
                starts = to_numpy(chunk["position"])
                yield from _split_into_pieces(
                    chunk, lane_ids, starts, lane_sizes, dtype, window
                ).to_batches()

    placed_df = rows.join(
        reduce(DataFrame.union, placement_dfs).hint("shuffle_hash"), "number"
    )
    return placed_df.mapInArrow(split_batches, PIECE_SCHEMA)


def _add_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based row index in ``row_id`` order, without shuffling the rows."""
    partition_id = shiftright("row_id", _ROW_BITS)
    counts = dict(rows.groupBy(partition_id).count().collect())
    sizes = np.array([counts.get(i, 0) for i in range(max(counts) + 1)])
    partition_offset = get(lit(np.cumsum(sizes) - sizes), partition_id.cast("int"))
    return rows.withColumn("number", partition_offset + col("row_id") % 2**_ROW_BITS)


@dataclass
class _Lane:
    """A chain of windows that tracks its current window's seed and duplicate keys (``twins``)."""

    number: int
    window: int
    n_tokens: int = 0
    seed: int | None = None
    twins: set[int] = field(default_factory=set)
    is_waiting: bool = False

    def place(
        self, twin: int, document: int, size: int, used: np.ndarray
    ) -> tuple[int, int, int]:
        """Append a document and return (document number, lane number, position in the lane)."""
        position = self.n_tokens
        self.n_tokens += size
        used[document] = True
        n_window_tokens = self.n_tokens % self.window
        if n_window_tokens == 0:
            self.seed, self.twins = None, set()
        elif n_window_tokens <= size:
            self.seed, self.twins = document, {twin}
        else:
            self.twins.add(twin)
        return document, self.number, position

    def fill(
        self, hits: np.ndarray, used: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Place the top unused ``hits`` until the seed changes; set ``is_waiting`` if it does not."""
        seed, has_skipped_duplicate = self.seed, False
        for _, size, score, twin, document in map(
            np.void.item, hits[~used[hits["number"]]]
        ):
            if score != EXCLUDED_SCORE and twin in self.twins:
                has_skipped_duplicate = True
            elif score == EXCLUDED_SCORE and has_skipped_duplicate:
                # Only duplicates remain, so let the next search rank them all together.
                break
            else:
                yield self.place(twin, document, size, used)
                if self.seed != seed:
                    break
        self.is_waiting = self.seed == seed


def _places(search: CorpusSearch, lanes: list[_Lane]) -> Iterator[tuple[int, int, int]]:
    """Yield a placement for every document, each the best unused match for its lane's seed.

    A lane whose hits were used by other lanes searches again, so search depth affects only the
    number of searches: a lane never falls back to a lower-ranked document.
    """
    used = np.zeros(search.statistics.n_documents, bool)
    size = (octet_length("ids") / search.dtype.itemsize).cast("long")
    seed_candidates = search.rows.select("twin", "number", size).orderBy(
        "twin", "number"
    )
    for lane, seed_row in zip(lanes, seed_candidates.take(len(lanes))):
        yield lane.place(*seed_row, used)
    depth = MIN_DEPTH
    while not used.all():
        active, deferred = (
            lanes[: HITS_AT_ONCE // depth],
            lanes[HITS_AT_ONCE // depth :],
        )
        queries = [Query(lane.seed, list(lane.twins)) for lane in active]
        for lane, hits in zip(active, search.best_unused(queries, used, depth)):
            yield from lane.fill(hits, used)
        waiting = [lane for lane in active if lane.is_waiting]
        lanes = waiting + deferred + [lane for lane in active if not lane.is_waiting]
        if 4 * len(waiting) > len(active):
            depth = min(2 * depth, HITS_AT_ONCE)
        elif 16 * len(waiting) < len(active):
            depth = max(depth // 2, MIN_DEPTH)


def _batch_placements(placements: Iterator[tuple[int, int, int]]) -> Iterator[pa.Table]:
    """Yield placements as Arrow tables of bounded size, without keeping a Python object per row."""
    while len(
        batch := np.fromiter(islice(placements, PLACEMENTS_PER_BATCH), _PLACEMENT_DTYPE)
    ):
        yield pa.table({name: batch[name] for name in _PLACEMENT_DTYPE.names})


def _split_into_pieces(
    rows: pa.Table | pa.RecordBatch,
    lane_ids: np.ndarray,
    starts: np.ndarray,
    lane_sizes: np.ndarray,
    dtype: np.dtype,
    window: int,
) -> pa.Table:
    """Split documents at window boundaries, given their ``lane_ids`` and in-lane ``starts``.

    The full windows of all lanes come first, followed by the remainder of each lane.
    """
    sizes, ids = from_binary(rows["ids"], dtype)
    remainders = lane_sizes % window
    full_sizes = lane_sizes - remainders
    full_shifts = np.cumsum(full_sizes) - full_sizes
    remainder_shifts = (
        full_sizes.sum() + np.cumsum(remainders) - remainders - full_sizes
    )
    row_indices, piece_starts, lengths = _split_at_window_boundaries(
        starts, sizes, window
    )
    lane_ids = lane_ids[row_indices]
    shifts = np.where(
        piece_starts < full_sizes[lane_ids],
        full_shifts[lane_ids],
        remainder_shifts[lane_ids],
    )
    parent_indices, piece_starts, lengths = _split_at_window_boundaries(
        piece_starts + shifts, lengths, window
    )
    row_indices = row_indices[parent_indices]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row_indices),
            "row_id": rows["row_id"].take(row_indices),
            "start": piece_starts - shifts[parent_indices] - starts[row_indices],
            "length": lengths,
            "ids": to_binary(lengths, ids.astype(TOKEN_ID_DTYPE)),
            "doc_tokens": sizes[row_indices],
            "sequence_id": piece_starts // window,
            "offset": piece_starts % window,
        }
    )


def _split_at_window_boundaries(
    starts: np.ndarray, sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans at multiples of ``window``; return each piece's span index, start and length."""
    ends = starts + sizes
    span_indices, window_offsets = ragged_indices(
        (ends - 1) // window - starts // window + 1
    )
    window_ids = starts[span_indices] // window + window_offsets
    piece_starts = np.maximum(starts[span_indices], window_ids * window)
    return (
        span_indices,
        piece_starts,
        np.minimum(ends[span_indices], (window_ids + 1) * window) - piece_starts,
    )
