"""Tests that top-k search computes few exact similarities beyond the matches it returns."""

import numpy as np
import pyarrow as pa
import pytest

from offerloom.functions.arrays import SparseRows, search_sorted_ids, to_list_array
from offerloom.search import screening
from offerloom.search.signatures import SectorBonuses, SignatureScheme, probes


def make_tile(ratings: np.ndarray, n_members: np.ndarray) -> pa.Table:
    """Build a tile of rating profiles with no pruning bounds from a matrix where 0 means unrated."""
    rows, products = np.nonzero(ratings)
    n, sizes = len(ratings), np.bincount(rows)
    ids = [
        f"é{number}" for number in np.random.default_rng(0).permutation(n_members.sum())
    ]
    return pa.table(
        {
            "key": np.arange(n),
            "sector": (np.arange(n) % 3).astype(str),
            "products": to_list_array(sizes, products),
            "ratings": to_list_array(sizes, ratings[rows, products]),
            "members": list(
                map(sorted, to_list_array(n_members, pa.array(ids)).to_pylist())
            ),
            "n_members": n_members,
            "examined": [0] * n,
            "signed": [[0]] * n,
            "floor": np.zeros(n),
            "last_id": pa.nulls(n, pa.string()),
        }
    )


def test_low_similarity_threshold_does_not_score_every_pair(monkeypatch):
    tile = make_tile(
        np.random.default_rng(1).uniform(1, 5, (600, 6)), np.ones(600, int)
    )
    original_at = screening._PairwiseDotProducts.at
    pair_counts = []

    def counting_at(dot_products, rows, columns):
        pair_counts.append(len(rows))
        return original_at(dot_products, rows, columns)

    monkeypatch.setattr(screening._PairwiseDotProducts, "at", counting_at)
    assert len(screening.find_top_k_members(tile, tile, 5, 1.0)[0]) == 5 * 600
    assert sum(pair_counts) < 6 * 600


@pytest.mark.parametrize("bonus", [0.8, 1.0, 1.2])
def test_tightening_bounds_preserves_matches_and_ties(monkeypatch, bonus):
    monkeypatch.setattr(screening, "_GROUP_COST", 20)
    monkeypatch.setattr(screening, "_ROW_COST", 0)
    monkeypatch.setattr(screening, "PAIRS_AT_ONCE", 300)
    monkeypatch.setattr(screening, "SHORTLISTED_AT_ONCE", 500)
    rng = np.random.default_rng(2)
    ratings = rng.choice([0.0, 2, 4, 5], (500, 16), p=[0.85, 0.03, 0.08, 0.04])
    ratings = ratings[ratings.any(axis=1)]
    n_members = rng.choice([1, 1, 1, 2, 7], len(ratings))
    tile = make_tile(ratings, n_members)
    normed = ratings / np.linalg.norm(ratings, axis=1)[:, None]
    sectors = np.arange(len(normed)) % 3
    scores = np.minimum(
        normed @ normed.T * np.where(sectors[:, None] == sectors, bonus, 1), 1
    )
    id_order = np.argsort(sum(tile["members"].to_pylist(), []))
    scores = np.repeat(scores, n_members, axis=1)[:, id_order]
    expected = id_order[np.argsort(-scores.round(9), kind="stable")[:, :7]]
    assert (
        screening.find_top_k_members(tile, tile, 7, bonus)[1].tolist()
        == expected.ravel().tolist()
    )


def test_small_bucket_is_probed_once_across_all_bands():
    baskets = SparseRows(np.array([2]), np.array([1, 2]), np.array([4.0, 3.0]))
    scheme = SignatureScheme(
        np.array([1, 2]), np.array([5, 9]), 100, 10_000, np.zeros(0, np.int64)
    )
    bonuses = SectorBonuses(np.zeros(1, np.int64), np.ones(1))
    bucket_probes = probes(baskets, scheme.sign(baskets), np.zeros(1), bonuses)
    assert (bucket_probes.bucket >= 0).sum() == 2


@pytest.mark.parametrize("low", [-(2**63), -2, 2**63 - 4])
def test_search_sorted_ids_handles_many_values_in_narrow_range(low):
    positions, found = search_sorted_ids(
        np.array([low + 1, low + 2]), low + np.arange(40) % 4
    )
    assert positions.tolist() == [0, 0, 1, 2] * 10
    assert found.tolist() == [False, True, True, False] * 10
