"""TF-IDF weighted word shingles for a whole corpus, with exact document frequencies.

One row per shingle would be many times the size of the corpus. Instead, the distinct texts are
hash-partitioned into blocks, and shingle hashes are range-partitioned across reducers (the ``hub``
column). Each block sends each reducer one packed list of shingles and partial counts, so even a
shingle that occurs in every text is shuffled only once per block. The reducer returns frequencies
only for shingles that occur in more than one text. With very many blocks the lists would shrink to
single shingles, so aggregation then runs in stages, each merging partial counts for the next.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from offerloom.functions.arrays import matrix_to_list_array, search_sorted_ids, to_numpy
from offerloom.functions.hashing import hash_bucket
from offerloom.llm.batches import (
    group_by_partition_id,
    from_binary,
    portions,
    iter_run_slices,
    to_binary,
)
from offerloom.llm.weighted_minhash import WeightedSampler
from offerloom.llm.words import Words, splitmix64, count_unique

BLOCK_BYTES = 2**22
BLOCK_TEXTS = 20_000
MAX_FAN_OUT = 8_192
BATCH_BYTES = 2**21

# Tolerance for similarity comparisons, so rounding never drops a pair exactly at the threshold.
TOLERANCE = 1e-6

# The shingle hash and the text's index within its block are packed into one integer sort key.
_HASH_BITS = 48
_TEXT_BITS = 16

_PARTIAL_COUNTS_SCHEMA = "hub int, sender int, shingles binary, counts binary"
_FREQUENCIES_SCHEMA = "sender int, shingles binary, frequencies binary"
_SKETCH_SCHEMA = """
    node long, digest binary, total double, rarity double, shingles binary, weights binary,
    bands array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH settings for near-duplicate detection.

    Given ``n`` distinct texts, a shingle's weight is ``(1 + ln tf) * (1 + ln((n + s) / (df + s)))``
    with ``s = 1 + smoothing * n``. This down-weights boilerplate, while shingles found in well under
    a ``smoothing`` fraction of the texts get similar IDFs, so a large cluster of near-duplicates
    does not down-weight its own shared content. With the default bands, the false negative rate at
    similarity 0.8 is three in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    rows_per_band: int = 5
    smoothing: float = 0.01

    def weights(
        self, counts: np.ndarray, frequencies: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute TF-IDF weights from term ``counts`` and document ``frequencies``."""
        prior = 1 + self.smoothing * n_texts
        idf = 1 + np.log((n_texts + prior) / (frequencies + prior))
        return ((1 + np.log(counts)) * idf).astype(np.float32)


def sketch_texts(
    texts: DataFrame, n_texts: int, n_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Compute weighted MinHash sketches of the distinct ``texts`` (digest, text).

    ``n_texts`` and ``n_bytes`` are the count and total size of the distinct texts.

    Returns a ``node`` id, the ``digest``, the ``total`` and mean (``rarity``) shingle weight, the
    ``shingles`` shared with other texts and their ``weights``, and the LSH ``bands``. The shared
    fraction of a text's weight is an upper bound on its similarity to any other text, so texts
    whose fraction is below the threshold cannot have a near-duplicate and are filtered out.
    """
    min_blocks = max(1, n_bytes / BLOCK_BYTES, n_texts / BLOCK_TEXTS)
    n_stages = max(1, math.ceil(math.log(min_blocks, MAX_FAN_OUT)))
    fan_out = math.ceil(min_blocks ** (1 / n_stages))

    def count_shingles(rows: pa.Table) -> _ShingleCounts:
        block = _Block.of(rows, similarity.shingle_words)
        return _ShingleCounts(block.number, *count_unique(block.shingles))

    def build_sketches(block: pa.Table, frequency_table: pa.Table) -> pa.Table:
        return _sketch_block(
            _Block.of(block, similarity.shingle_words),
            frequency_table,
            n_texts,
            similarity,
        )

    word_hashes = texts.mapInArrow(_hash_words, "digest binary, words binary")
    bucketed = word_hashes.withColumn("block", hash_bucket("digest", fan_out**n_stages))
    # Deduplicate by digest: a hot text appears once per input batch, which would overflow its block.
    blocks = group_by_partition_id(bucketed, "block", one_per="digest")
    frequencies = _aggregate_document_frequencies(
        blocks,
        count_shingles,
        [_ButterflyStage(fan_out, fan_out**i) for i in range(n_stages)],
    )
    return blocks.cogroup(frequencies).applyInArrow(build_sketches, _SKETCH_SCHEMA)


class _ShingleCounts(NamedTuple):
    """The sorted shingles of one block or reducer, with their partial document counts."""

    sender: int
    shingles: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _ButterflyStage:
    """One shuffle stage of a butterfly network.

    With ids written in base ``fan_out``, a shingle's reducer id is its sender's id with the digit
    at place value ``stride`` replaced by the next digit of the shingle's hash.
    """

    fan_out: int
    stride: int

    @property
    def _count_type(self) -> type:
        return np.uint16 if self.stride == 1 else np.int64

    def report(self, local_counts: _ShingleCounts) -> pa.Table:
        n_ranges = self.stride * self.fan_out
        range_ids = (local_counts.shingles >> (_HASH_BITS - 32)) * n_ranges >> 32
        runs = list(iter_run_slices(range_ids))
        digits = range_ids[[run.start for run in runs]].astype(np.int32) % self.fan_out
        sender_digit = local_counts.sender // self.stride % self.fan_out
        counts = local_counts.counts.astype(self._count_type)
        return pa.table(
            {
                "hub": local_counts.sender + (digits - sender_digit) * self.stride,
                "sender": np.full(len(runs), local_counts.sender, np.int32),
                "shingles": [_pack_sorted(local_counts.shingles[run]) for run in runs],
                "counts": [counts[run].tobytes() for run in runs],
            }
        )

    def merge(self, partial_counts: pa.Table) -> _ShingleCounts:
        _, shingles, counts = self._unpacked(partial_counts)
        distinct, inverse = np.unique(shingles, return_inverse=True)
        return _ShingleCounts(
            partial_counts["hub"][0].as_py(), distinct, np.bincount(inverse, counts)
        )

    def answer(self, partial_counts: pa.Table) -> pa.Table:
        """Compute frequencies in a final-stage reducer, which has all counts for its shingles."""
        sizes, shingles, counts = self._unpacked(partial_counts)
        distinct, n_senders = count_unique(shingles)
        shared, _ = count_unique(
            np.append(distinct[n_senders > 1], shingles[counts > 1])
        )
        indices, is_shared = search_sorted_ids(shared, shingles)
        indices = indices[is_shared]
        frequencies = np.ones(len(shingles), np.int64)
        frequencies[is_shared] = np.bincount(indices, counts[is_shared])[indices]
        return _build_frequency_table(
            partial_counts["sender"], sizes, shingles, frequencies
        )

    def relay(self, partial_counts: pa.Table, frequency_table: pa.Table) -> pa.Table:
        """Propagate frequencies from the next stage back to an intermediate reducer's senders."""
        sizes, shingles, _ = self._unpacked(partial_counts)
        return _build_frequency_table(
            partial_counts["sender"],
            sizes,
            shingles,
            _lookup_frequencies(shingles, frequency_table),
        )

    def _unpacked(
        self, partial_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, counts = from_binary(partial_counts["counts"], self._count_type)
        shingle_arrays = [
            _unpack_sorted(packed) for packed in to_numpy(partial_counts["shingles"])
        ]
        return sizes, np.concatenate(shingle_arrays), counts


def _aggregate_document_frequencies(
    senders: GroupedData,
    count_fn: Callable[[pa.Table], _ShingleCounts],
    stages: list[_ButterflyStage],
) -> GroupedData:
    """Return corpus-wide document frequencies of shingles in multiple texts, grouped by sender."""
    stage, *remaining_stages = stages

    def emit_partial_counts(rows: pa.Table) -> pa.Table:
        return stage.report(count_fn(rows))

    reducers = group_by_partition_id(
        senders.applyInArrow(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA), "hub"
    )
    if remaining_stages:
        cogrouped = reducers.cogroup(
            _aggregate_document_frequencies(reducers, stage.merge, remaining_stages)
        )
        frequencies = cogrouped.applyInArrow(
            lambda partials, totals: stage.relay(partials, totals), _FREQUENCIES_SCHEMA
        )
    else:
        frequencies = reducers.applyInArrow(
            lambda partials: stage.answer(partials), _FREQUENCIES_SCHEMA
        )
    return group_by_partition_id(frequencies, "sender")


@dataclass(frozen=True)
class _Block:
    """A block's distinct texts and the count of each (shingle, text) pair, sorted by shingle."""

    number: int
    digests: np.ndarray
    shingles: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, shingle_words: int) -> "_Block":
        digests, first_indices = np.unique(to_numpy(rows["digest"]), return_index=True)
        sizes, words = from_binary(rows["words"].take(first_indices), np.uint32)
        # Pad texts shorter than the shingle size so that they produce exactly one shingle.
        padding = np.maximum(shingle_words - sizes, 0)
        words = np.insert(words, np.repeat(np.cumsum(sizes), padding), 0)
        n_windows = len(words) - shingle_words + 1
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(shingle_words):
            hashes += words[offset : offset + n_windows]
            hashes *= 0x9E3779B97F4A7C15
        text_indices = np.repeat(
            np.arange(len(sizes)), sizes + padding - shingle_words + 1
        )
        hashes = splitmix64(
            hashes[np.arange(len(text_indices)) + text_indices * (shingle_words - 1)]
        )
        keys, counts = count_unique(hashes << _TEXT_BITS | text_indices.view(np.uint64))
        block_id = rows["block"][0].as_py()
        return cls(
            block_id, digests, keys >> _TEXT_BITS, keys.astype(np.uint16), counts
        )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lower-cased words of each text, deduplicating texts within each batch."""
    for batch in batches:
        _, first_indices = np.unique(to_numpy(batch["digest"]), return_index=True)
        is_first = pa.array(np.bincount(first_indices, minlength=batch.num_rows) > 0)
        for chunk in portions(
            batch.append_column("is_first", is_first), "text", BATCH_BYTES
        ):
            chunk = chunk.filter(chunk["is_first"])
            words = Words.of(pc.utf8_lower(chunk["text"]))
            hashes = to_binary(words.sizes, words.hashes())
            yield pa.record_batch({"digest": chunk["digest"], "words": hashes})


def _build_frequency_table(
    senders: pa.ChunkedArray,
    sizes: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
) -> pa.Table:
    is_shared = frequencies > 1
    n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
    columns = {
        "sender": senders,
        "shingles": to_binary(n_shared, shingles[is_shared]),
        "frequencies": to_binary(n_shared, frequencies[is_shared]),
    }
    return pa.table(columns).filter(n_shared > 0)


def _lookup_frequencies(shingles: np.ndarray, frequency_table: pa.Table) -> np.ndarray:
    """Look up each shingle's document frequency in ``frequency_table``, defaulting to 1."""
    _, shared_shingles = from_binary(frequency_table["shingles"], np.uint64)
    _, shared_frequencies = from_binary(frequency_table["frequencies"], np.int64)
    order = np.argsort(shared_shingles)
    indices, is_shared = search_sorted_ids(shared_shingles[order], shingles)
    frequencies = np.ones(len(shingles), np.int64)
    frequencies[is_shared] = shared_frequencies[order[indices[is_shared]]]
    return frequencies


def _sketch_block(
    block: _Block, frequency_table: pa.Table, n_texts: int, similarity: SimilarityConfig
) -> pa.Table:
    frequencies = _lookup_frequencies(block.shingles, frequency_table)
    weights = similarity.weights(block.counts, frequencies, n_texts)
    is_shared = frequencies > 1
    totals = np.bincount(block.texts, weights)
    shared_fractions = np.bincount(block.texts, weights * is_shared) / totals
    is_candidate = shared_fractions >= similarity.threshold - TOLERANCE

    indices = np.flatnonzero(is_candidate[block.texts])
    indices = indices[np.argsort(block.texts[indices], kind="stable")]
    sampler = WeightedSampler(similarity.n_bands, similarity.rows_per_band)
    bands = [
        sampler.bands(block.shingles[indices[run]], weights[indices[run]])
        for run in iter_run_slices(block.texts[indices])
    ]
    indices = indices[is_shared[indices]]
    n_shared = np.bincount(block.texts[indices], minlength=len(totals))[is_candidate]
    return pa.table(
        {
            "node": (block.number << _TEXT_BITS) + np.flatnonzero(is_candidate),
            "digest": pa.array(block.digests[is_candidate], pa.binary()),
            "total": totals[is_candidate],
            "rarity": (totals / np.bincount(block.texts))[is_candidate],
            "shingles": to_binary(n_shared, block.shingles[indices]),
            "weights": to_binary(n_shared, weights[indices]),
            "bands": matrix_to_list_array(
                np.array(bands, np.int64).reshape(-1, similarity.n_bands)
            ),
        }
    )


def _pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode sorted hashes into byte planes so shuffle compression removes leading zeros."""
    deltas = np.diff(values, prepend=np.uint64(0))
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_sorted(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(byte_planes.T.ravel().view(np.uint64))
