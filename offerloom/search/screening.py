"""Top-k search over one tile of taste vectors: screen pairs cheaply, then rescore exactly.

Screening uses float32 and may produce false positives, but no false negatives. Each query has a
``floor``, a strict lower bound on the similarity of its matches. If it is known to have enough
matches at the similarity cap of 1, where ties are broken by lowest id, it also has a ``last_id``,
the highest id that can still qualify. Both bounds tighten as screening finds matches, so a larger
tile does not increase the number of pairs rescored per query.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.functions.arrays import (
    Batch,
    SparseRows,
    search_sorted_ids,
    to_matrix,
    to_numpy,
    ragged_indices,
)
from offerloom.search.matching import (
    CHUNK_CELLS,
    TIE_TOLERANCE,
    build_match_lists,
    top_k_indices_per_row,
)
from offerloom.search.signatures import get_skipped_entries

SCREEN_BATCH_SIZE = 2_048
PAIRS_AT_ONCE = 2**16
SHORTLISTED_AT_ONCE = 2**20
ENTRIES_AT_ONCE = 2**20
# A block has thousands of members, and multiplying them by only a few rows at a time is slow.
BOUNDS_BATCH_SIZE = 2**20

# Lower bounds are computed from per-group maxima, using this many groups per requested match.
_GROUPS_PER_MATCH = 8
# Overhead of screening a group separately, per group and per row, measured in pair comparisons.
_GROUP_COST, _ROW_COST = 100_000, 250
# Pairs are packed into one sort key, with this many bits each for row, column and quantised score.
_SCORE_BITS = 21
# Step size of quantised similarities. One step above 1 marks a pair guaranteed to reach the cap.
_QUANTIZATION_STEP = 2.0**-20
_QUANTIZED_CAP = 2**20 + 1

Pairs = tuple[np.ndarray, np.ndarray]
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_sectors(queries: Batch, candidates: Batch) -> Pairs:
    """Encode query and candidate sectors as integers. Null sectors never match."""
    sectors = pc.unique(queries["sector"])
    candidate_sectors = pc.index_in(
        candidates["sector"], sectors, skip_nulls=True
    ).fill_null(-1)
    return to_numpy(pc.index_in(queries["sector"], sectors)), to_numpy(
        candidate_sectors
    )


def compute_block_bounds(
    block: pa.RecordBatch, k: int, bonus: float
) -> tuple[np.ndarray, pa.Array]:
    """Compute each vector's ``floor`` and ``last_id`` from its top ``k`` matches in the block."""
    lower_bounds = np.zeros(block.num_rows)
    last_idx = np.full(block.num_rows, -1)
    ids = pc.list_flatten(block["members"])
    parent_rows = pc.list_parent_indices(block["members"])
    if len(ids) < k:
        return lower_bounds, pa.nulls(block.num_rows, pa.string())
    candidates = (
        block.drop_columns("members")
        .take(parent_rows)
        .append_column("id", ids)
        .sort_by("id")
    )
    left, right = (
        _to_float32(SparseRows.of(side).unit_length()) for side in (block, candidates)
    )
    cosines = left.dot_products(right)
    tolerance = _slack(left) * max(bonus, 1.0)
    query_sectors, candidate_sectors = encode_sectors(block, candidates)
    n_groups = min(_GROUPS_PER_MATCH * k, len(right))
    for batch in _batch_slices(len(left), BOUNDS_BATCH_SIZE // len(right)):
        matrix = cosines(batch)
        sectors = query_sectors[batch]
        sectors = sectors[:1] if (sectors == sectors[0]).all() else sectors
        matrix *= np.where(
            sectors[:, None] == candidate_sectors, np.float32(bonus), np.float32(1)
        )
        groups = matrix[:, len(right) % n_groups :].reshape(len(matrix), -1, n_groups)
        min_scores = np.partition(groups.max(axis=1), -k)[:, -k] - tolerance[batch]
        lower_bounds[batch] = np.minimum(min_scores, 1.0) - TIE_TOLERANCE
        capped_rows = np.flatnonzero(min_scores >= 1)
        is_at_cap = matrix[capped_rows] >= (
            1 + tolerance[batch][capped_rows, None]
        ).astype(np.float32)
        flat_idx = np.flatnonzero(is_at_cap)
        starts = np.arange(len(capped_rows)) * len(right)
        last_idx[batch.start + capped_rows] = (
            flat_idx[np.searchsorted(flat_idx, starts) + k - 1] - starts
        )
    return lower_bounds, candidates["id"].take(pa.array(last_idx, mask=last_idx < 0))


def best_lists(
    queries: pa.Table, candidates: pa.Table, k: int, bonus: float
) -> pa.Table:
    """Run ``find_top_k_members`` on a tile and return one match list per query."""
    rows, members, scores = find_top_k_members(queries, candidates, k, bonus)
    ids = pc.list_flatten(candidates["members"]).combine_chunks()
    return build_match_lists(queries["key"], rows, ids.take(members), scores)


def find_top_k_members(
    queries: pa.Table, candidates: pa.Table, k: int, bonus: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` members within its bounds, among candidates with its signature.

    Returns query rows, indices into the flattened member list and similarities, sorted by query.
    """
    ids = pc.list_flatten(candidates["members"]).combine_chunks()
    n_members = to_numpy(pc.list_value_length(candidates["members"]))
    member_offsets = np.cumsum(n_members) - n_members
    # Nulls rank last, so a query with a null last_id accepts every id.
    ranks = pc.rank(pa.chunked_array([ids, *queries["last_id"].chunks]))
    id_ranks, last_id_ranks = np.split(to_numpy(ranks).astype(np.int64), [len(ids)])
    min_id_ranks = id_ranks[member_offsets]
    lower_bounds = np.maximum(to_numpy(queries["floor"]), 0.0)

    left = SparseRows.of(queries).unit_length()
    right = SparseRows.of(candidates).unit_length()
    is_skipped = get_skipped_entries(
        left, to_numpy(queries["examined"]), to_matrix(queries["signed"])
    )
    pruned_left = _to_float32(left.only(~is_skipped))
    pruned_right = _to_float32(
        right.only(np.isin(right.products, pruned_left.products))
    )
    # Exclude pairs that share a skipped product: they are counted under a different signature.
    cosines = _PairwiseDotProducts(
        left.with_values(np.where(is_skipped, -1e9, left.values)), right
    )
    (query_sectors, candidate_sectors), tolerance = encode_sectors(
        queries, candidates
    ), _slack(left)
    shortlist = _TopKCandidates(
        k,
        lower_bounds,
        last_id_ranks,
        tolerance * max(bonus, 1.0),
        n_members,
        min_id_ranks,
    )

    for query_idx, candidate_idx, is_same_sector in _iter_sector_groups(
        query_sectors, candidate_sectors, bonus
    ):
        factor = bonus if is_same_sector else 1.0
        if not is_same_sector:
            shortlist.trim()
        thresholds = np.maximum(
            shortlist.floors[query_idx] / factor - tolerance[query_idx], 0.0
        )
        can_match = pruned_left.lengths[query_idx] >= thresholds
        query_idx = query_idx[can_match]
        thresholds = thresholds[can_match]
        screened = _screen_pairs(
            pruned_left.pick(query_idx), pruned_right.pick(candidate_idx), thresholds
        )
        for rows, columns, dots in _coalesce_pair_batches(screened):
            rows = query_idx[rows]
            columns = candidate_idx[columns]
            is_valid = min_id_ranks[columns] <= shortlist.last_order[rows]
            is_valid &= (
                is_same_sector or query_sectors[rows] != candidate_sectors[columns]
            )
            shortlist.add(
                rows[is_valid], columns[is_valid], dots[is_valid] * np.float64(factor)
            )

    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for rows, columns in shortlist.by_query():
        factors = np.where(
            query_sectors[rows] == candidate_sectors[columns], bonus, 1.0
        )
        scores = np.minimum(cosines.at(rows, columns) * factors, 1.0)
        pair_idx, positions = ragged_indices(
            n_members[columns] * (scores > shortlist.floors[rows])
        )
        members = member_offsets[columns[pair_idx]] + positions
        is_valid = id_ranks[members] <= shortlist.last_order[rows[pair_idx]]
        pair_idx = pair_idx[is_valid]
        members = members[is_valid]
        top_k = top_k_indices_per_row(
            rows[pair_idx] - rows[0], scores[pair_idx], id_ranks[members], k
        )
        results.append((rows[pair_idx[top_k]], members[top_k], scores[pair_idx[top_k]]))
    return tuple(map(np.concatenate, zip(*results)))


class _TopKCandidates:
    """Accumulates screened pairs that may be in a query's top ``k``, and the bounds they imply.

    A pair may be added several times with a partial similarity, which must not exceed the exact
    value by more than ``tolerance``. Each candidate represents ``n_members`` ids, and
    ``min_id_ranks`` holds the rank of its lowest id.
    """

    def __init__(
        self,
        k: int,
        lower_bounds: np.ndarray,
        last_id_ranks: np.ndarray,
        tolerance: np.ndarray,
        n_members: np.ndarray,
        min_id_ranks: np.ndarray,
    ):
        self.floors = lower_bounds.copy()
        self.last_order = last_id_ranks.copy()
        self._k = k
        self._slack = tolerance
        self._columns = np.argsort(min_id_ranks)
        self._places = np.argsort(self._columns)
        self._n_members, self._orders = (
            n_members[self._columns],
            min_id_ranks[self._columns],
        )
        self._kept = np.zeros(0, np.int64)
        self._added = []
        self._n_added = 0

    def add(
        self, rows: np.ndarray, columns: np.ndarray, similarities: np.ndarray
    ) -> None:
        quantised = (np.minimum(similarities, 1.0) / _QUANTIZATION_STEP).astype(
            np.int64
        )
        quantised += similarities >= 1 + self._slack[rows]
        self._added.append(
            _packed(rows, self._places[columns], _QUANTIZED_CAP - quantised)
        )
        self._n_added += len(rows)
        if self._n_added > max(SHORTLISTED_AT_ONCE, 2 * len(self._kept)):
            self.trim()

    def trim(self) -> None:
        """Tighten the bounds, and drop the pairs that fall outside them."""
        if not self._n_added:
            return
        pairs = np.sort(np.concatenate([self._kept, *self._added]))
        self._kept = np.concatenate(
            [self._trimmed(batch) for batch in _batch_pairs_by_row(pairs)]
        )
        self._added, self._n_added = [], 0

    def by_query(self) -> Iterator[Pairs]:
        """Yield the remaining distinct pairs in row order, never splitting a row across batches."""
        self.trim()
        for rows, positions, _ in map(_unpacked, _batch_pairs_by_row(self._kept)):
            yield rows, self._columns[positions]

    def _trimmed(self, pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[np.diff(pairs >> _SCORE_BITS, prepend=-1) != 0]
        rows, positions, distances = _unpacked(pairs)
        _, ranked_distances, ranked_positions = _unpacked(
            np.sort(_packed(rows, distances, positions))
        )
        starts = np.flatnonzero(np.diff(rows, prepend=-1) != 0)
        unique_rows = rows[starts]
        sizes = np.diff(starts, append=len(rows))

        member_offsets = np.append(0, np.cumsum(self._n_members[ranked_positions]))
        kth_idx = np.searchsorted(member_offsets, member_offsets[starts] + self._k) - 1
        is_full = kth_idx < starts + sizes
        full_rows = unique_rows[is_full]
        quantised = _QUANTIZED_CAP - ranked_distances[kth_idx[is_full]]
        min_scores = np.where(
            quantised == _QUANTIZED_CAP,
            1.0,
            quantised * _QUANTIZATION_STEP - self._slack[full_rows],
        )
        self.floors[full_rows] = np.maximum(
            self.floors[full_rows], min_scores - TIE_TOLERANCE
        )

        kth_idx = starts[sizes >= self._k] + self._k - 1
        kth_idx = kth_idx[ranked_distances[kth_idx] == 0]
        capped_rows = rows[kth_idx]
        self.last_order[capped_rows] = np.minimum(
            self.last_order[capped_rows], self._orders[ranked_positions[kth_idx]]
        )

        max_distances = (
            _QUANTIZED_CAP
            + 1
            - (
                (self.floors[unique_rows] - self._slack[unique_rows])
                / _QUANTIZATION_STEP
            ).astype(np.int64)
        )
        in_range = distances <= np.repeat(max_distances, sizes)
        return pairs[
            in_range
            & (
                self._orders[positions]
                <= np.repeat(self.last_order[unique_rows], sizes)
            )
        ]


def _packed(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high << _SCORE_BITS | middle) << _SCORE_BITS | low


def _unpacked(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = 2**_SCORE_BITS - 1
    return pairs >> 2 * _SCORE_BITS, pairs >> _SCORE_BITS & mask, pairs & mask


def _batch_pairs_by_row(pairs: np.ndarray) -> list[np.ndarray]:
    """Split sorted, packed pairs at row boundaries into batches of about ``PAIRS_AT_ONCE``."""
    boundaries = np.unique(pairs[::PAIRS_AT_ONCE] >> 2 * _SCORE_BITS) << 2 * _SCORE_BITS
    return np.split(pairs, np.searchsorted(pairs, boundaries))[1:]


class _PairwiseDotProducts:
    """Computes float64 dot products for selected pairs of ``left`` and ``right`` rows."""

    def __init__(self, left: SparseRows, right: SparseRows):
        products, left_idx = np.unique(left.products, return_inverse=True)
        right_idx, is_shared = search_sorted_ids(products, right.products)
        self._left = SparseRows(left.sizes, left_idx, left.values)
        self._width = len(products)
        self._right = SparseRows(right.sizes, right_idx, right.values).only(is_shared)

    def at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        is_selected = np.bincount(rows) > 0
        n_entries = is_selected.sum() * self._width + self._right.sizes[columns].sum()
        if len(rows) > 1 and n_entries > ENTRIES_AT_ONCE:
            halves = map(self.at, np.array_split(rows, 2), np.array_split(columns, 2))
            return np.concatenate(list(halves))
        left = self._left.pick(np.flatnonzero(is_selected))
        right = self._right.pick(columns)
        dense_left = np.zeros(len(left) * self._width)
        dense_left[left.owners * self._width + left.products] = left.values
        offsets = np.repeat(
            (np.cumsum(is_selected)[rows] - 1) * self._width, right.sizes
        )
        return np.bincount(
            right.owners, dense_left[offsets + right.products] * right.values, len(rows)
        )


def _iter_sector_groups(
    query_sectors: np.ndarray, candidate_sectors: np.ndarray, bonus: float
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield query indices, candidate indices and a same-sector flag; cross-sector group last."""
    for sector in np.intersect1d(query_sectors, candidate_sectors) if bonus > 0 else ():
        yield np.flatnonzero(query_sectors == sector), np.flatnonzero(
            candidate_sectors == sector
        ), True
    has_cross_sector = (query_sectors != candidate_sectors[0]) | (
        candidate_sectors != candidate_sectors[0]
    ).any()
    if has_cross_sector.any():
        yield np.flatnonzero(has_cross_sector), np.arange(len(candidate_sectors)), False


def _screen_pairs(
    left: SparseRows, right: SparseRows, thresholds: np.ndarray
) -> Iterator[ScoredPairs]:
    """Yield all pairs whose dot product exceeds the left row's threshold.

    A pair may be yielded again with a partial dot product. Entries must be in signature order.
    When cheaper than a full comparison, the signature is extended by one product: rows form one
    group per possible next shared product, plus one for pairs that share no further products.
    """
    if len(left) * len(right) < 10 * _GROUP_COST:
        yield from _screen_pairs_by_matmul(left, right, thresholds)
        return
    products, counts = np.unique(left.products, return_counts=True)
    signature = products[counts == len(left)]
    left_ext = _SignatureExtensions(left, signature, thresholds)
    right_ext = _SignatureExtensions(right, signature)
    n_left = left_ext.holders(products)
    n_right = right_ext.holders(products)
    is_shared = (n_left > 0) & (n_right > 0)
    costs = n_left * n_right + _ROW_COST * (n_left + n_right) + _GROUP_COST
    if costs[is_shared].sum() >= len(left) * len(right):
        yield from _screen_pairs_by_matmul(left, right, thresholds)
        return
    yield from _screen_pairs_by_matmul(
        left.only(left_ext.is_signed), right.only(right_ext.is_signed), thresholds
    )
    for product in products[is_shared]:
        rows, left_group = left_ext.by(product)
        columns, right_group = right_ext.by(
            product, (thresholds[rows] / left_group.lengths).min()
        )
        for row_idx, column_idx, dots in _screen_pairs(
            left_group, right_group, thresholds[rows]
        ):
            yield rows[row_idx], columns[column_idx], dots


class _SignatureExtensions:
    """Index of the entries that can extend ``signature`` while keeping their row's reach (its
    remaining norm) at or above ``thresholds``.
    """

    def __init__(
        self,
        rows: SparseRows,
        signature: np.ndarray,
        thresholds: np.ndarray | None = None,
    ):
        self.is_signed = np.isin(rows.products, signature)
        weights = np.where(self.is_signed, 0.0, rows.values**2).astype(np.float64)
        prefix_sums = np.cumsum(weights) - weights
        skipped_weights = prefix_sums - prefix_sums[rows.starts[rows.owners]]
        self._reach = np.sqrt(
            np.maximum(rows.lengths[rows.owners] ** 2 - skipped_weights, 0.0)
        )
        min_reach = 0.0 if thresholds is None else thresholds[rows.owners]
        entries = np.flatnonzero(~self.is_signed & (self._reach >= min_reach))
        self._entries = entries[np.argsort(rows.products[entries], kind="stable")]
        self._rows, self._products = rows, rows.products[self._entries]

    def holders(self, products: np.ndarray) -> np.ndarray:
        start, end = (
            self._products.searchsorted(products, side) for side in ("left", "right")
        )
        return end - start

    def by(self, product: int, min_reach: float = 0.0) -> tuple[np.ndarray, SparseRows]:
        """Return the indices and vectors of rows extended by ``product``, minus skipped entries."""
        start, end = (
            self._products.searchsorted(product, side) for side in ("left", "right")
        )
        extensions = self._entries[start:end]
        rows = self._rows
        extensions = extensions[self._reach[extensions] >= min_reach]
        row_idx = rows.owners[extensions]
        parent_idx, positions = ragged_indices(rows.sizes[row_idx])
        entries = rows.starts[row_idx][parent_idx] + positions
        is_retained = self.is_signed[entries] | (entries >= extensions[parent_idx])
        retained = entries[is_retained]
        sizes = np.bincount(parent_idx[is_retained])
        return row_idx, SparseRows(
            sizes, rows.products[retained], rows.values[retained]
        )


def _screen_pairs_by_matmul(
    left: SparseRows, right: SparseRows, thresholds: np.ndarray
) -> Iterator[ScoredPairs]:
    """Screen pairs by matrix multiplication, pruning rows whose norms cannot meet the threshold."""
    if not len(left.products) or not len(right.products):
        return
    thresholds = thresholds.astype(np.float32)
    required_norms = thresholds / np.maximum(left.lengths, 1e-30)
    right_norms = right.lengths
    rows = np.argsort(required_norms)
    columns = np.argsort(-right_norms)
    left = left.pick(rows)
    thresholds = thresholds[rows, None]
    required_norms = required_norms[rows]
    for batch in _batch_slices(len(right), SCREEN_BATCH_SIZE):
        block = columns[batch]
        n_eligible = np.searchsorted(required_norms, right_norms[block[0]], "right")
        if not n_eligible:
            return
        dots = left.take(slice(n_eligible)).dot_products(right.pick(block))
        for chunk in _batch_slices(n_eligible, CHUNK_CELLS // len(block)):
            matrix = dots(chunk)
            flat_idx = _sparse_flatnonzero(matrix > thresholds[chunk])
            row_idx = flat_idx // len(block)
            yield rows[chunk][row_idx], block[
                flat_idx - row_idx * len(block)
            ], matrix.ravel()[flat_idx]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a mostly false mask, scanning eight elements at a time."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return byte_idx[bit_idx >> 3] << 3 | bit_idx & 7


def _coalesce_pair_batches(pairs: Iterable[ScoredPairs]) -> Iterator[ScoredPairs]:
    """Coalesce pairs into batches of at least ``PAIRS_AT_ONCE``; the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in pairs:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= PAIRS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _to_float32(rows: SparseRows) -> SparseRows:
    return rows.with_values(rows.values.astype(np.float32))


def _slack(rows: SparseRows) -> np.ndarray:
    """Return an upper bound on the float32 rounding error in each row's cosine similarities."""
    return (rows.sizes + 8) * float(np.finfo(np.float32).eps)


def _batch_slices(n_rows: int, batch_size: int) -> list[slice]:
    batch_size = max(1, batch_size)
    return [
        slice(start, min(start + batch_size, n_rows))
        for start in range(0, n_rows, batch_size)
    ]
