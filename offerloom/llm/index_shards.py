"""The BM25 index of a corpus, as a table of shards that is built once and searched many times.

Documents are hash-partitioned. Within a partition, a shard holds documents of one topic and of
similar weight (the sum of their impacts), so it has few distinct terms and a low upper bound on
its scores. Topics are fitted on a bounded sample; they affect the cost of a search, but never its
results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, substring

from offerloom.functions.arrays import to_numpy, ragged_indices
from offerloom.llm.batches import from_binary, portions, iter_run_slices, to_binary
from offerloom.llm.bm25 import CorpusStatistics, Postings, count_terms
from offerloom.llm.words import splitmix64, count_unique
from offerloom.runtime import materialise

BATCH_BYTES = 2**19
SHARD_DOCUMENTS = 1_024
SHARD_POSTINGS = 2**18
MAX_TOPICS = 32
SAMPLE_DOCUMENTS = 1_000
SAMPLE_TOKENS = 512

DOCUMENT_DTYPE = np.dtype(
    [("twin", "<i8"), ("number", "<i8"), ("size", "<i8"), ("weight", "<f8")]
)
_KMEANS_ITERATIONS = 6
# Topics above this cosine similarity have largely the same terms and are merged.
_SAME_TOPIC_THRESHOLD = 0.7
_COUNT_DTYPE = np.dtype("<u4")
_TERM_COUNTS_SCHEMA = """
    part int, topic int, twin long, number long, size long, weight double, terms binary,
    counts binary"""
_SHARD_SCHEMA = """
    turn int, topic int, documents binary, terms binary, n_postings binary, holders binary,
    counts binary"""


@dataclass(frozen=True)
class Shard:
    """An index shard: ``documents``, distinct ``terms`` and postings (``holders``, ``counts``)."""

    topic: int
    documents: np.ndarray
    terms: np.ndarray
    n_postings: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def all_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Shard"]:
        """Yield a zero-copy shard for each row of an index."""
        dtypes = {
            "documents": DOCUMENT_DTYPE,
            "terms": "<u4",
            "n_postings": "<u2",
            "holders": "<u2",
        }
        for batch in batches:
            for row, topic in enumerate(batch["topic"].to_pylist()):
                arrays = [
                    np.frombuffer(batch[key][row].as_buffer(), dtypes[key])
                    for key in dtypes
                ]
                counts = batch["counts"][row].as_buffer()
                itemsize = len(counts) // len(arrays[-1])
                yield cls(topic, *arrays, np.frombuffer(counts, f"<u{itemsize}"))

    def postings(self, doc_mask: np.ndarray, statistics: CorpusStatistics) -> Postings:
        """Return impact-weighted postings for the selected documents, renumbered from zero."""
        terms, doc_indices, counts = self._of(doc_mask)
        impacts = statistics.impacts(
            terms, counts, self.documents["size"][doc_mask][doc_indices]
        )
        sizes = np.bincount(terms, minlength=len(statistics.frequencies))
        return Postings(sizes, doc_indices, impacts, int(doc_mask.sum()))

    def term_lists(self, doc_mask: np.ndarray, dtype: np.dtype) -> pa.Array:
        """Return the distinct terms of each selected document, encoded as binary."""
        terms, doc_indices, _ = self._of(doc_mask)
        return to_binary(
            np.bincount(doc_indices), terms[np.argsort(doc_indices)].astype(dtype)
        )

    def _of(self, doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.flatnonzero(doc_mask.take(self.holders))
        sizes = np.diff(
            np.searchsorted(positions, self.n_postings.cumsum(dtype=np.int64)),
            prepend=0,
        )
        doc_indices = (np.cumsum(doc_mask) - 1).take(self.holders[positions])
        return (
            np.repeat(self.terms.astype(np.int64), sizes),
            doc_indices,
            self.counts[positions],
        )


def part_of(doc_numbers: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the id of the index partition that holds each document."""
    return (splitmix64(doc_numbers.astype(np.uint64)) % n_partitions).astype(np.int32)


def build_index(
    df: DataFrame,
    dtype: np.dtype,
    statistics: CorpusStatistics,
    n_partitions: int,
    shard_tokens: int,
) -> DataFrame:
    """Build an index with ``n_partitions`` partitions from ``number``, ``twin`` and ``ids``.

    Each partition starts with every topic's highest-weight shard, so searches find good hits early.
    """
    centroids = df.sparkSession.sparkContext.broadcast(
        _fit_topics(df, dtype, statistics)
    )
    shard_bytes = min(shard_tokens, SHARD_POSTINGS) * dtype.itemsize

    def compute_term_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in portions(batch, "ids", BATCH_BYTES):
                sizes, ids = from_binary(sub_batch["ids"], dtype)
                doc_indices, terms, counts = count_terms(sizes, ids)
                impacts = statistics.impacts(terms, counts, sizes[doc_indices])
                n_terms = np.bincount(doc_indices)
                yield pa.record_batch(
                    {
                        "part": part_of(to_numpy(sub_batch["number"]), n_partitions),
                        "topic": _assign_topics(centroids.value, n_terms, terms),
                        "twin": sub_batch["twin"],
                        "number": sub_batch["number"],
                        "size": sizes,
                        "weight": np.bincount(doc_indices, impacts),
                        "terms": to_binary(n_terms, terms),
                        "counts": to_binary(n_terms, counts.astype(_COUNT_DTYPE)),
                    }
                )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_counts = [0] * MAX_TOPICS
        for batch in batches:
            for run in iter_run_slices(to_numpy(batch["topic"])):
                topic = batch["topic"][run.start].as_py()
                for sub_batch in portions(batch[run], "terms", shard_bytes):
                    for start in range(0, len(sub_batch), SHARD_DOCUMENTS):
                        shard_counts[topic] += 1
                        yield _build_index_shard(
                            sub_batch.slice(start, SHARD_DOCUMENTS),
                            dtype,
                            shard_counts[topic],
                        )

    term_counts = df.mapInArrow(
        compute_term_counts, _TERM_COUNTS_SCHEMA
    ).repartitionById(n_partitions, "part")
    sorted_counts = term_counts.sortWithinPartitions("topic", desc("weight"))
    return materialise(
        sorted_counts.mapInArrow(build_shards, _SHARD_SCHEMA).sortWithinPartitions(
            "turn"
        )
    )


def _build_index_shard(
    term_counts: pa.RecordBatch, dtype: np.dtype, shard_rank: int
) -> pa.RecordBatch:
    """Invert per-document term counts into a single row of the index."""
    documents = np.empty(len(term_counts), DOCUMENT_DTYPE)
    for name in DOCUMENT_DTYPE.names:
        documents[name] = to_numpy(term_counts[name])
    n_terms, terms = from_binary(term_counts["terms"], dtype)
    _, counts = from_binary(term_counts["counts"], _COUNT_DTYPE)
    term_order = np.argsort(terms, kind="stable")
    unique_terms, n_postings = count_unique(terms.astype("<u4"))
    arrays = {
        "documents": documents,
        "terms": unique_terms,
        "n_postings": n_postings.astype("<u2"),
        "holders": ragged_indices(n_terms)[0][term_order].astype("<u2"),
        "counts": counts[term_order].astype(np.min_scalar_type(counts.max())),
    }
    metadata = {
        "turn": pa.array([shard_rank], pa.int32()),
        "topic": term_counts["topic"][:1],
    }
    return pa.record_batch(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _fit_topics(
    df: DataFrame, dtype: np.dtype, statistics: CorpusStatistics
) -> np.ndarray:
    """Fit a term-by-topic weight matrix with spherical k-means on sampled document prefixes."""
    stride = max(1, statistics.n_documents // SAMPLE_DOCUMENTS)
    prefixes = df.filter(col("number") % stride == 0).select(
        substring("ids", 1, SAMPLE_TOKENS * dtype.itemsize).alias("ids")
    )
    doc_indices, terms, _ = count_terms(*from_binary(prefixes.toArrow()["ids"], dtype))
    sample_vocab, terms = np.unique(terms, return_inverse=True)
    n_terms = np.bincount(doc_indices)
    idf = statistics.idf[sample_vocab, None]
    # Seed each topic with one document; the rest go to a placeholder topic that is ignored.
    topics = np.minimum(
        np.argsort(splitmix64(np.arange(len(n_terms), dtype=np.uint64))), MAX_TOPICS
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((len(sample_vocab), MAX_TOPICS + 1))
        np.add.at(sums, (terms, topics[doc_indices]), n_terms[doc_indices] ** -0.5)
        means = sums[:, np.unique(topics[topics < MAX_TOPICS])] * idf
        means /= np.maximum(np.linalg.norm(means, axis=0), 1e-9)
        is_distinct = ~np.triu(means.T @ means > _SAME_TOPIC_THRESHOLD, 1).any(axis=0)
        weights = (means[:, is_distinct] * idf).astype(np.float32)
        topics = _assign_topics(weights, n_terms, terms)
    centroids = np.zeros((len(statistics.idf), weights.shape[1]), np.float32)
    centroids[sample_vocab] = weights
    return centroids


def _assign_topics(
    centroids: np.ndarray, n_terms: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return each document's closest topic, given the documents' concatenated distinct ``terms``."""
    similarities = np.add.reduceat(
        centroids.take(terms, axis=0), np.cumsum(n_terms) - n_terms
    )
    return similarities.argmax(axis=1).astype(np.int32)
