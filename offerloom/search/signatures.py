"""Signature-based bucketing that guarantees similar baskets share a bucket.

Products are ordered by ascending frequency. The signature of a pair of baskets is their rarest
shared product, extended with the next rarest for as long as too many baskets contain the whole
signature. Signatures therefore grow with the portfolio, without a length limit, and bucket sizes
stay roughly constant.

Two unit vectors with a given signature can overlap only in its products and, unless it ended
early because they share no other product, in more frequent ones. The norm of that part of a
vector is its *reach*, and the cosine is at most the product of the two reaches. A candidate is
indexed under each of its signatures by reach band; a query probes only the bands that could
exceed its similarity lower bound. This is prefix filtering (Bayardo, Ma and Srikant, 2007), with
the frequency-dependent path length of McCauley, Mikkelsen and Pagh (2018).

Large buckets are also indexed by sector. A band that could exceed the lower bound only with the
sector bonus is probed only in the query's own sector. Other buckets are not split into bands,
because every probed bucket returns a separate match list.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from offerloom.functions.arrays import (
    SparseRows,
    chunks,
    search_sorted_ids,
    to_numpy,
    ragged_indices,
)
from offerloom.runtime import materialise

REACH_BANDS = np.array([0.4, 0.6, 0.8, 1.0])
# Shuffling a basket to one more bucket costs as much as screening it against thousands of others.
TARGET_BUCKET_SIZE = 2_000_000
LARGE_BUCKET_SHARE = 1 / 16
SIGNATURE_BATCH_SIZE = 1_024

# Only this many of the most frequent signatures are tracked per length; others are not split.
MAX_KNOWN_SIGNATURES = 100_000

# Fallback buckets for comparing broad baskets (see ``SignatureScheme.is_broad``) with all others.
BROAD_CANDIDATES, OTHER_CANDIDATES = -1, -2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Signatures(NamedTuple):
    """Parallel arrays with one element per (basket, signature) pair.

    Of the basket's first ``examined`` entries, a match with this signature contains exactly those
    at the positions in ``signed``. Rows of the ``signed`` matrix are padded with their last value.
    """

    row: np.ndarray
    first_bucket: np.ndarray
    reach: np.ndarray
    examined: np.ndarray
    signed: np.ndarray
    is_large: np.ndarray

    def first_bucket_within(self, sector_hashes: np.ndarray) -> np.ndarray:
        """Return ``first_bucket``, scoped to the basket's sector where the bucket is large."""
        sector_buckets = _first_bucket_id(
            _extend_hash(self.first_bucket, sector_hashes[self.row])
        )
        return np.where(self.is_large, sector_buckets, self.first_bucket)

    def is_missing(self, baskets: SparseRows) -> np.ndarray:
        """Return a mask of the baskets that have no signature because they are too broad."""
        return np.bincount(self.row, minlength=len(baskets)) == 0


class SectorBonuses(NamedTuple):
    """Each basket's sector hash and its multiplier (at least 1) for same-sector matches."""

    sectors: np.ndarray
    factors: np.ndarray


class IndexEntries(NamedTuple):
    """One element per basket and bucket it is indexed in, sorted by ``row``."""

    row: np.ndarray
    bucket: np.ndarray


class Probes(NamedTuple):
    """One element per basket and bucket it probes, sorted by ``row``."""

    row: np.ndarray
    bucket: np.ndarray
    examined: np.ndarray
    signed: np.ndarray


class _SignatureLevel(NamedTuple):
    """Signatures of one length, with their entry matrix, hashes and parent hashes."""

    entries: np.ndarray
    path: np.ndarray
    parent: np.ndarray
    is_split: np.ndarray


@dataclass(frozen=True)
class SignatureScheme:
    """Basket counts of the most frequent products, and sorted hashes of the ``split`` signatures.

    All other products are treated as rare. ``depth`` is the maximum signature length.
    """

    products: np.ndarray
    holders: np.ndarray
    n_baskets: int
    bucket_size: int
    split: np.ndarray
    depth: int = 1

    @classmethod
    def fit(
        cls, baskets: DataFrame, bucket_size: int | None = None
    ) -> "SignatureScheme":
        """Fit the scheme by counting baskets per signature, in one pass per signature length.

        A signature found in more than ``bucket_size`` baskets is split only if that reduces the
        total number of pairs; splitting on strongly correlated products would increase it.
        """
        bucket_size = bucket_size or TARGET_BUCKET_SIZE
        counts_df = (
            baskets.select(explode("products").alias("id")).groupBy("id").count()
        )
        frequent_df = counts_df.orderBy(desc("count"), "id").limit(MAX_KNOWN_SIGNATURES)
        products, basket_counts = map(
            to_numpy, frequent_df.toArrow().sort_by("id").columns
        )
        scheme = cls(
            products, basket_counts, baskets.count(), bucket_size, np.zeros(0, np.int64)
        )

        paths, sizes = _extend_hash(np.zeros_like(products), products), basket_counts
        while (is_oversized := sizes > bucket_size).any():
            paths, sizes = paths[is_oversized], sizes[is_oversized]
            extensions_df = materialise(
                scheme._splitting(paths)._count_longest(baskets)
            )
            pair_counts_df = extensions_df.groupBy("parent").agg(F.sum(F.pow("n", 2)))
            pair_counts = dict(pair_counts_df.collect())
            should_split = (
                np.array([pair_counts.get(path, 0) for path in paths.tolist()])
                < sizes**2.0
            )
            scheme = scheme._splitting(paths[should_split])
            oversized_df = extensions_df.filter(col("n") > bucket_size).orderBy(
                desc("n"), "path"
            )
            parents, paths, sizes = map(
                to_numpy, oversized_df.limit(MAX_KNOWN_SIGNATURES).toArrow()
            )
            sizes = np.where(search_sorted_ids(scheme.split, parents)[1], sizes, 0)
        return scheme

    def rarest_first(self, baskets: SparseRows) -> SparseRows:
        """Sort each basket's entries into signature order (ascending product frequency)."""
        order = np.lexsort((baskets.products, self._shares(baskets), baskets.owners))
        return SparseRows(baskets.sizes, baskets.products[order], baskets.values[order])

    def commonest_first(self, baskets: SparseRows) -> np.ndarray:
        """Return each basket's products, those its nearest neighbours most likely share first."""
        priority = self._shares(baskets) * baskets.values**4
        return baskets.products[
            np.lexsort((baskets.products, -priority, baskets.owners))
        ]

    def is_broad(self, baskets: SparseRows) -> np.ndarray:
        """Flag baskets that cost more to replicate per product than to compare with all others."""
        return baskets.sizes**2 > self.n_baskets

    def sign(self, baskets: SparseRows) -> Signatures:
        """Generate all possible signatures for baskets already sorted by ``rarest_first``."""
        frequencies = self._shares(baskets)
        weights = baskets.unit_length().values ** 2
        ends = (baskets.starts + baskets.sizes)[baskets.owners]
        cumulative_weights = np.cumsum(weights)
        suffix_weights = cumulative_weights[ends - 1] - cumulative_weights
        results = []
        for entries, path, _, is_split in self._levels(baskets):
            last = entries[:, -1]
            padding = self.depth - entries.shape[1]
            row = baskets.owners[last]
            # A split signature covers only pairs that share nothing else; others use a longer one.
            reach = np.sqrt(
                weights[entries].sum(axis=1) + ~is_split * suffix_weights[last]
            )
            examined = np.where(is_split, baskets.sizes[row], baskets.places[last])
            signed = baskets.places[np.column_stack([entries, *[last] * padding])]
            expected_size = self.n_baskets * frequencies[entries].prod(axis=1)
            is_large = expected_size > LARGE_BUCKET_SHARE * self.bucket_size
            results.append(
                (row, _first_bucket_id(path), reach, examined, signed, is_large)
            )
        return Signatures(*map(np.concatenate, zip(*results)))

    def _levels(self, baskets: SparseRows) -> Iterator[_SignatureLevel]:
        entries = np.flatnonzero(~self.is_broad(baskets)[baskets.owners])[:, None]
        n_remaining = baskets.sizes[baskets.owners] - baskets.places - 1
        parent = np.zeros(len(entries), np.int64)
        for _ in range(self.depth):
            last = entries[:, -1]
            path = _extend_hash(parent, baskets.products[last])
            _, is_split = search_sorted_ids(self.split, path)
            yield _SignatureLevel(entries, path, parent, is_split)
            parent_idx, offsets = ragged_indices(is_split * n_remaining[last])
            entries = np.column_stack(
                [entries[parent_idx], last[parent_idx] + offsets + 1]
            )
            parent = path[parent_idx]

    def _splitting(self, paths: np.ndarray) -> "SignatureScheme":
        return replace(self, split=np.union1d(self.split, paths), depth=self.depth + 1)

    def _count_longest(self, baskets: DataFrame) -> DataFrame:
        """Count the baskets per signature of length ``depth``, as ``parent, path, n``."""

        def generate_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(batch, SIGNATURE_BATCH_SIZE):
                    *_, last_level = self._levels(
                        self.rarest_first(SparseRows.of(chunk))
                    )
                    yield pa.record_batch(
                        {"parent": last_level.parent, "path": last_level.path}
                    )

        vectors_df = baskets.select("products", "ratings")
        signatures_df = vectors_df.mapInArrow(
            generate_signatures, "parent bigint, path bigint"
        )
        return signatures_df.groupBy("parent", "path").agg(count("*").alias("n"))

    def _shares(self, baskets: SparseRows) -> np.ndarray:
        product_idx, is_known = search_sorted_ids(self.products, baskets.products)
        frequencies = np.zeros(len(product_idx))
        frequencies[is_known] = self.holders[product_idx[is_known]] / max(
            self.n_baskets, 1
        )
        return frequencies


def build_index_entries(
    baskets: SparseRows, signatures: Signatures, bonuses: SectorBonuses
) -> IndexEntries:
    """Return the buckets in which each basket is indexed as a candidate."""
    index_by_sector = signatures.is_large & (bonuses.factors[signatures.row] > 1)
    band = np.searchsorted(
        REACH_BANDS[:-1], np.where(signatures.is_large, signatures.reach, 1.0)
    )
    fallback_buckets = np.where(
        signatures.is_missing(baskets), BROAD_CANDIDATES, OTHER_CANDIDATES
    )
    columns = _concat_sorted_by_row(
        (signatures.row, signatures.first_bucket + band),
        (
            signatures.row[index_by_sector],
            (signatures.first_bucket_within(bonuses.sectors) + band)[index_by_sector],
        ),
        (np.arange(len(baskets)), fallback_buckets),
    )
    return IndexEntries(*columns)


def probes(
    baskets: SparseRows,
    signatures: Signatures,
    lower_bounds: np.ndarray,
    bonuses: SectorBonuses,
) -> Probes:
    """Return the buckets each basket must probe to find all matches above its lower bound."""

    def build_fallback_probes(rows: np.ndarray, bucket: int) -> tuple[np.ndarray, ...]:
        zero_positions = np.zeros((len(rows), signatures.signed.shape[1]), np.int64)
        return rows, np.full_like(rows, bucket), np.zeros_like(rows), zero_positions

    max_cosine = signatures.reach[:, None] * REACH_BANDS
    lower_bounds = lower_bounds[signatures.row, None]
    can_match = max_cosine * bonuses.factors[signatures.row, None] >= lower_bounds
    can_match[~signatures.is_large, :-1] = False
    sig_idx, band = np.nonzero(can_match)
    sector_buckets = signatures.first_bucket_within(bonuses.sectors)[sig_idx]
    base_buckets = np.where(
        (max_cosine >= lower_bounds)[sig_idx, band],
        signatures.first_bucket[sig_idx],
        sector_buckets,
    )
    columns = _concat_sorted_by_row(
        (
            signatures.row[sig_idx],
            base_buckets + band,
            signatures.examined[sig_idx],
            signatures.signed[sig_idx],
        ),
        build_fallback_probes(np.arange(len(baskets)), BROAD_CANDIDATES),
        build_fallback_probes(
            np.flatnonzero(signatures.is_missing(baskets)), OTHER_CANDIDATES
        ),
    )
    return Probes(*columns)


def get_skipped_entries(
    baskets: SparseRows, examined: np.ndarray, signed: np.ndarray
) -> np.ndarray:
    """Return a mask of the entries that a match with the probed signature cannot contain.

    Expects exactly one probe per basket.
    """
    is_skipped = baskets.places < examined[baskets.owners]
    is_skipped[baskets.starts[:, None] + signed] = False
    return is_skipped


def _first_bucket_id(path: np.ndarray) -> np.ndarray:
    return (path.view(np.uint64) >> np.uint64(4)).astype(np.int64) * len(REACH_BANDS)


def _extend_hash(path: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Return the hash of each product sequence after appending one more product."""
    mixed = (
        path.view(np.uint64) + products.astype(np.uint64) + _HASH_MULTIPLIER
    ) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(32))) * _HASH_MULTIPLIER).view(np.int64)


def _concat_sorted_by_row(*groups: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    columns = list(map(np.concatenate, zip(*groups)))
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]
