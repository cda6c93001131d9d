"""BM25 retrieval over token ids: corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from offerloom.functions.arrays import ragged_indices
from offerloom.llm.batches import iter_run_slices
from offerloom.llm.words import count_unique

# Standard BM25 parameters: term frequency saturation (K1) and length normalisation (B).
K1 = 1.2
B = 0.75

CELLS_PER_BATCH = 2**20
POSTINGS_PER_BATCH = 2**16

# Impacts are quantised to this step, so sums are exact in any order and identical texts always tie.
_SCORE_QUANTUM = 2.0**-28
# Terms matching over this fraction of (query, document) pairs are cheaper in a matrix product.
_DENSE_TERM_FRACTION = 0.002


def count_terms(
    sizes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document, term, count) arrays for concatenated documents, sorted by document."""
    n_bits = int(ids.max(initial=0)).bit_length()
    # Use 32-bit keys where possible, since they sort much faster.
    doc_indices = np.arange(
        len(sizes), dtype=np.uint32 if len(sizes) << n_bits < 2**32 else np.int64
    )
    keys, counts = count_unique(np.repeat(doc_indices << n_bits, sizes) | ids)
    return (
        (keys >> n_bits).astype(np.int64),
        (keys & 2**n_bits - 1).astype(ids.dtype),
        counts,
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """The document frequency of each term, and the corpus's document and token counts."""

    frequencies: np.ndarray
    n_documents: int
    n_tokens: int

    @cached_property
    def idf(self) -> np.ndarray:
        """The inverse document frequency of each term; zero if it cannot match a second document."""
        raw_idf = np.log1p(
            (self.n_documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )
        return np.where(self.frequencies > 1, raw_idf, 0)

    def impacts(
        self, terms: np.ndarray, counts: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's BM25 score contribution, given its count and the document length."""
        length_norm = K1 * (
            1 - B + B * doc_lengths * (self.n_documents / self.n_tokens)
        )
        impacts = self.idf[terms] * counts * (K1 + 1) / (counts + length_norm)
        return np.rint(impacts / _SCORE_QUANTUM) * _SCORE_QUANTUM


class Postings:
    """Posting lists for terms 0, 1, ...: ``sizes`` entries each of ``holders`` and ``weights``."""

    def __init__(
        self,
        sizes: np.ndarray,
        holders: np.ndarray,
        weights: np.ndarray,
        n_holders: int,
    ):
        self.sizes = sizes
        self.holders = holders
        self.weights = weights
        self.n_holders = n_holders
        self._starts = np.cumsum(sizes) - sizes

    @classmethod
    def of_queries(cls, queries: Sequence[np.ndarray], vocab_size: int) -> "Postings":
        """Build unit-weight postings from queries, each a list of distinct terms."""
        query_ids, _ = ragged_indices(np.array([len(query) for query in queries]))
        terms = np.concatenate(queries)
        query_ids = query_ids[np.argsort(terms, kind="stable")].astype(
            np.min_scalar_type(len(queries))
        )
        sizes = np.bincount(terms, minlength=vocab_size)
        return cls(sizes, query_ids, np.ones(len(terms), np.uint8), len(queries))

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return the array indices of the postings of ``terms``."""
        sizes = self.sizes[terms]
        offsets = self._starts[terms] - (np.cumsum(sizes) - sizes)
        return np.repeat(offsets, sizes) + np.arange(sizes.sum())

    def scores(self, queries: "Postings", is_active: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per active query and one column per document."""
        terms = self._terms[queries.sizes[self._terms] > 0]
        (doc_term_rows, doc_matrix), (query_term_rows, query_matrix) = (
            self._matrix,
            queries._matrix,
        )
        n_pairs = self.sizes[terms] * queries.sizes[terms]
        is_dense = n_pairs > _DENSE_TERM_FRACTION * self.n_holders * queries.n_holders
        is_dense &= (doc_term_rows[terms] >= 0) & (query_term_rows[terms] >= 0)
        dense_terms = terms[is_dense]
        sparse_terms = terms[~is_dense]
        active_matrix = query_matrix[query_term_rows[dense_terms]].compress(
            is_active, axis=1
        )
        scores = (
            active_matrix.astype(doc_matrix.dtype).T
            @ doc_matrix[doc_term_rows[dense_terms]]
        )
        query_ids = queries.holders[queries.places(sparse_terms)]
        sparse_terms = np.repeat(sparse_terms, queries.sizes[sparse_terms])
        mask = is_active[query_ids]
        self._add_postings(
            scores, (np.cumsum(is_active) - 1)[query_ids[mask]], sparse_terms[mask]
        )
        return scores

    @cached_property
    def _terms(self) -> np.ndarray:
        return np.flatnonzero(self.sizes)

    @cached_property
    def _matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """A term-to-row lookup (-1 if absent) and the weight matrix of the most frequent terms."""
        terms = self._terms[
            self.sizes[self._terms] > _DENSE_TERM_FRACTION * self.n_holders
        ]
        terms = np.sort(
            terms[np.argsort(-self.sizes[terms])[: CELLS_PER_BATCH // self.n_holders]]
        )
        term_rows = np.full(len(self.sizes), -1, np.int32)
        indices = self.places(terms)
        term_rows[terms] = np.arange(len(terms))
        matrix = np.zeros((len(terms), self.n_holders), self.weights.dtype)
        row_offsets = np.repeat(
            np.arange(len(terms)) * self.n_holders, self.sizes[terms]
        )
        matrix.reshape(-1)[row_offsets + self.holders[indices]] = self.weights[indices]
        return term_rows, matrix

    def _add_postings(
        self, scores: np.ndarray, query_rows: np.ndarray, terms: np.ndarray
    ) -> None:
        """Scatter-add the posting weights of ``terms`` into their ``query_rows`` of ``scores``."""
        sizes = self.sizes[terms]
        for run in iter_run_slices(np.cumsum(sizes) // POSTINGS_PER_BATCH):
            indices = self.places(terms[run])
            flat_indices = (
                np.repeat(query_rows[run] * self.n_holders, sizes[run])
                + self.holders[indices]
            )
            np.add.at(scores.reshape(-1), flat_indices, self.weights[indices])


class InvertedIndex:
    """An inverted index over one shard's documents, scored with corpus-wide statistics."""

    def __init__(
        self, sizes: np.ndarray, ids: np.ndarray, statistics: CorpusStatistics
    ):
        doc_indices, self._terms, counts = count_terms(sizes, ids)
        impacts = statistics.impacts(self._terms, counts, sizes[doc_indices])
        term_order = np.argsort(self._terms, kind="stable")
        n_postings = np.bincount(self._terms, minlength=len(statistics.frequencies))
        self._postings = Postings(
            n_postings, doc_indices[term_order], impacts[term_order], len(sizes)
        )
        self._first_term = np.searchsorted(doc_indices, np.arange(len(sizes) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using all terms of the document ``seed`` as the query."""
        postings = self._postings
        indices = postings.places(
            self._terms[self._first_term[seed] : self._first_term[seed + 1]]
        )
        return np.bincount(
            postings.holders[indices], postings.weights[indices], postings.n_holders
        )

    def block_scores(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of document scores per query, where a query is a list of distinct terms."""
        query_postings = Postings.of_queries(queries, len(self._postings.sizes))
        return self._postings.scores(query_postings, np.ones(len(queries), bool))
