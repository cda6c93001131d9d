"""Tests for nearest-neighbour search, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offerloom.functions.arrays import SparseRows, to_list_array
from offerloom.plans import onboarding, similarity, sql
from offerloom.runtime import create_small_df
from offerloom.search import by_profile, by_ratings, screening
from offerloom.search.by_profile import ProfileIndex
from offerloom.search.cells import CellTree, CosineSimilarity, WeightedDistance
from offerloom.search.signatures import (
    SectorBonuses,
    SignatureScheme,
    build_index_entries,
    probes,
)
from tests.support import assert_rows_equal, query, run_reference_sql, tight_limits


def _make_rated_baskets(product_sets: list[set[int]], rng: random.Random) -> SparseRows:
    product_ids = np.array(
        [product for basket in product_sets for product in sorted(basket)]
    )
    ratings = np.array(rng.choices([1, 2, 3.5, 4, 5], k=len(product_ids)))
    return SparseRows(
        np.array([len(basket) for basket in product_sets]), product_ids, ratings
    )


def _random_baskets(n_smes: int) -> SparseRows:
    rng, products = random.Random(5), range(-5, 75)
    weights = [1 / (1 + n) for n in range(len(products))]
    product_sets = [
        set(rng.choices(products, weights, k=rng.randint(1, 9))) for _ in range(n_smes)
    ]
    return _make_rated_baskets(
        product_sets + [set(products[:size]) for size in (62, 63, 80)], rng
    )


def _fit_signature_scheme(
    spark, baskets: SparseRows, bucket_size: int
) -> SignatureScheme:
    list_arrays = [
        to_list_array(baskets.sizes, entries)
        for entries in (baskets.products, baskets.values)
    ]
    baskets_df = spark.createDataFrame(pa.table(list_arrays, ["products", "ratings"]))
    return SignatureScheme.fit(baskets_df, bucket_size)


def _count_pair_comparisons(
    baskets: SparseRows,
    scheme: SignatureScheme,
    least_cosine: float,
    bonus: float = 1.0,
) -> tuple[Counter, int]:
    """Return the count for each ordered candidate pair and the total number of comparisons."""
    thresholds = np.full(len(baskets), least_cosine)
    bonuses = SectorBonuses(np.arange(len(baskets)) % 8, np.full(len(baskets), bonus))
    baskets = scheme.rarest_first(baskets)
    signatures = scheme.sign(baskets)
    products_by_row = np.split(baskets.products, baskets.starts[1:])
    rows_by_bucket = defaultdict(list)
    for row, bucket in zip(*build_index_entries(baskets, signatures, bonuses)):
        rows_by_bucket[bucket].append(row)
    pair_counts, n_compared = Counter(), 0
    for row, bucket, prefix_length, positions in zip(
        *probes(baskets, signatures, thresholds, bonuses)
    ):
        skipped = set(products_by_row[row][:prefix_length]) - set(
            products_by_row[row][positions]
        )
        pair_counts.update(
            (row, other)
            for other in rows_by_bucket[bucket]
            if skipped.isdisjoint(products_by_row[other])
        )
        n_compared += len(rows_by_bucket[bucket])
    return pair_counts, n_compared


def _assert_similar_pairs_counted_once(
    baskets: SparseRows,
    scheme: SignatureScheme,
    least_cosine: float,
    bonus: float = 1.0,
) -> None:
    cosines = baskets.unit_length().dot_products(baskets.unit_length())(slice(None))
    sectors = np.arange(len(baskets)) % 8
    cosines[sectors[:, None] == sectors] *= bonus
    pair_counts, _ = _count_pair_comparisons(baskets, scheme, least_cosine, bonus)
    assert set(pair_counts.values()) == {1}
    assert set(zip(*np.nonzero(cosines > least_cosine + 1e-9))) <= set(pair_counts)


@pytest.mark.parametrize("bucket_size", [10_000, 30, 3])
def test_every_similar_pair_is_counted_in_exactly_one_bucket(spark, bucket_size):
    baskets = _random_baskets(200)
    scheme = _fit_signature_scheme(spark, baskets, bucket_size)
    for least_cosine, bonus in itertools.product([0.0, 0.7], [1.0, 1.2]):
        _assert_similar_pairs_counted_once(baskets, scheme, least_cosine, bonus)


def test_signatures_prune_most_comparisons(spark):
    baskets = _random_baskets(2000)
    scheme = _fit_signature_scheme(spark, baskets, bucket_size=30)
    _, n_compared = _count_pair_comparisons(baskets, scheme, least_cosine=0.7)
    assert n_compared < 0.1 * len(baskets) ** 2
    _, n_compared_with_bonus = _count_pair_comparisons(
        baskets, scheme, least_cosine=0.7, bonus=1.2
    )
    assert n_compared_with_bonus < 1.2 * n_compared


def test_signatures_are_extended_for_oversized_buckets(spark):
    rng = random.Random(8)
    baskets = _make_rated_baskets(
        [set(rng.sample(range(12), 6)) for _ in range(400)], rng
    )
    scheme = _fit_signature_scheme(spark, baskets, bucket_size=3)
    assert (
        max(
            len(set(positions))
            for positions in scheme.sign(scheme.rarest_first(baskets)).signed
        )
        > 4
    )
    _assert_similar_pairs_counted_once(baskets, scheme, 0.5)


def test_co_occurring_products_do_not_inflate_signature_count(spark):
    rng = random.Random(9)
    baskets = _make_rated_baskets(
        [set(rng.sample(range(24), 20)) for _ in range(500)], rng
    )
    scheme = _fit_signature_scheme(spark, baskets, bucket_size=3)
    assert len(scheme.sign(scheme.rarest_first(baskets)).row) < 2 * len(
        baskets.products
    )


def test_large_baskets_are_paired_only_with_baskets_sharing_rare_products(spark):
    rng = random.Random(10)
    large_baskets = [
        set(range(n // 2 * 100, n // 2 * 100 + 70)) - {n // 2 * 100 + n % 2}
        for n in range(20)
    ]
    baskets = _make_rated_baskets(large_baskets + [{-n} for n in range(1, 5000)], rng)
    pair_counts, _ = _count_pair_comparisons(
        baskets, _fit_signature_scheme(spark, baskets, bucket_size=30), least_cosine=0.0
    )
    large_pair_counts = {
        pair: n for pair, n in pair_counts.items() if min(pair) < len(large_baskets)
    }
    assert large_pair_counts == {
        (n, partner): 1 for n in range(len(large_baskets)) for partner in (n, n ^ 1)
    }


def _make_taste_batch(baskets: SparseRows, sectors: list[str | None]) -> pa.RecordBatch:
    """Build a batch of rating vectors, one SME each, that probe a bucket with no skipped products."""
    n_vectors = len(baskets)
    return pa.record_batch(
        {
            "key": np.arange(n_vectors),
            "sector": [sectors[n % len(sectors)] for n in range(n_vectors)],
            "products": to_list_array(baskets.sizes, baskets.products),
            "ratings": to_list_array(baskets.sizes, baskets.values),
            "members": [[f"s{n:04}"] for n in range(n_vectors)],
            "examined": [0] * n_vectors,
            "signed": [[0]] * n_vectors,
        }
    )


def _get_top_neighbour_ids(
    rating_vectors: pa.RecordBatch, k: int, bonus: float
) -> list[list[str]]:
    thresholds, last_ids = screening.compute_block_bounds(rating_vectors, k, bonus)
    queries = rating_vectors.append_column("floor", pa.array(thresholds)).append_column(
        "last_id", last_ids
    )
    top_matches = screening.best_lists(
        pa.table(queries), pa.table(rating_vectors), k, bonus
    )
    return [
        [match["neighbour_id"] for match in matches]
        for matches in top_matches["matches"].to_pylist()
    ]


@pytest.mark.parametrize("bonus", [0.8, 1.0, 1.2])
def test_grouped_screening_matches_brute_force_including_ties(monkeypatch, bonus):
    monkeypatch.setattr(screening, "_GROUP_COST", 20)
    monkeypatch.setattr(screening, "_ROW_COST", 0)
    monkeypatch.setattr(screening, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(screening, "ENTRIES_AT_ONCE", 2_000)
    baskets = _random_baskets(900)
    similarities = baskets.unit_length().dot_products(baskets.unit_length())(
        slice(None)
    )
    sectors = np.arange(len(baskets)) % 3
    similarities[(sectors[:, None] == sectors) & (sectors > 0)] *= bonus
    expected_indices = np.argsort(-np.minimum(similarities, 1).round(9), kind="stable")[
        :, :6
    ]
    actual = _get_top_neighbour_ids(
        _make_taste_batch(baskets, [None, "retail", "tech"]), 6, bonus
    )
    assert actual == [[f"s{n:04}" for n in indices] for indices in expected_indices]


def test_ties_at_similarity_cap_avoid_all_pairs_scoring(monkeypatch):
    ratings = np.random.default_rng(11).uniform(4, 5, 1_000)
    tied_baskets = SparseRows(np.full(500, 2), np.tile([1, 2], 500), ratings)
    original_at = screening._PairwiseDotProducts.at
    scored_rows = []

    def spy_at(dot_products, rows, columns):
        scored_rows.extend(rows)
        return original_at(dot_products, rows, columns)

    monkeypatch.setattr(screening._PairwiseDotProducts, "at", spy_at)
    assert (
        _get_top_neighbour_ids(_make_taste_batch(tied_baskets, ["retail"]), 3, 1.2)
        == [["s0000", "s0001", "s0002"]] * 500
    )
    assert len(scored_rows) == 3 * 500


@pytest.mark.parametrize(
    "metric", [CosineSimilarity(), WeightedDistance((3, 1, 0.5), (True, False, False))]
)
def test_cell_tree_prunes_most_cells_without_missing_neighbours(metric):
    rng = np.random.default_rng(6)
    categorical = rng.integers(0, 4, 3000) / 3
    numeric = rng.normal(size=(3000, 2))
    vectors = np.column_stack([categorical, numeric])
    points = metric.points(np.vstack([np.zeros(3), vectors]))
    tree = CellTree.fit(points[:1000], metric, points_per_cell=20)
    cell_ids = tree.cell_of(points)
    similarities = metric.similarities(points[:200], points)
    thresholds = np.sort(similarities)[:, -10] - 1e-12
    searched = set(zip(*tree.cells_within(points[:200], thresholds, radius_share=1.0)))
    rows, neighbours = np.nonzero(similarities > thresholds[:, None])
    assert set(zip(rows, cell_ids[neighbours])) <= searched
    assert len(searched) < 0.1 * 200 * len(set(cell_ids))


def test_profile_search_handles_duplicate_zero_and_opposite_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = [*rng.random((100, 3)), *[np.array([1.0, 2, 2])] * 50, *[np.zeros(3)] * 3]
    vectors += [np.array([2.0, 4, 4]), np.array([-1.0, -1, -1])]
    ids = [f"s{n * 37 % len(vectors)}" for n in range(len(vectors))]
    smes = create_small_df(
        spark, zip(ids, vectors), "sme_id string, features array<double>"
    )
    with tight_limits():
        actual = ProfileIndex.build(smes, CosineSimilarity(), k=4).nearest(
            smes, "sme_id"
        )

    points = CosineSimilarity().points(np.array(vectors))
    expected = []
    for sme_id, cosines in zip(ids, (points @ points.T).tolist()):
        candidates = sorted(
            (-round(c, 9), other_id, c)
            for other_id, c in zip(ids, cosines)
            if other_id != sme_id
        )
        expected += [
            (sme_id, rank, *candidate[1:])
            for rank, candidate in enumerate(candidates[:4], 1)
        ]
    assert_rows_equal(actual, expected)


def _assert_high_recall(approx: list, exact: list) -> None:
    """Assert at least 90% recall over (query_id, rank, neighbour, similarity) rows.

    A neighbour counts as a hit if it scores at least as high as the query's lowest exact match.
    """
    neighbours_by_query = defaultdict(list)
    min_scores = {}
    exact_scores = {}
    for query_id, _, neighbour, score in exact:
        min_scores[query_id], exact_scores[query_id, neighbour] = (
            min(score, min_scores.get(query_id, 1)),
            score,
        )
    for query_id, rank, neighbour, score in sorted(approx):
        neighbours_by_query[query_id].append((-round(score, 9), neighbour))
        assert rank == len(neighbours_by_query[query_id]) and neighbour != query_id
        assert score == pytest.approx(
            exact_scores.get((query_id, neighbour), min(score, min_scores[query_id]))
        )
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_query.values()
    )
    assert sum(
        score >= min_scores[query_id] - 1e-9 for query_id, _, _, score in approx
    ) >= 0.9 * len(exact)


def test_approx_similar_smes_has_high_recall_and_is_deterministic(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(by_ratings, "BLOCK_ROWS", 256)
    approx = similarity.approx_similar_smes(spark, medium_data).collect()
    _assert_high_recall(approx, run_reference_sql("similar_smes", medium_data)[1])
    assert_rows_equal(similarity.approx_similar_smes(spark, medium_data), approx)


def test_approx_cold_start_neighbours_has_high_recall(spark, medium_data, monkeypatch):
    monkeypatch.setattr(by_profile, "CELL_SIZE", 100)
    approx = onboarding.approx_cold_start_neighbours(spark, medium_data).collect()
    _, exact = query(
        f"""WITH answers AS ({sql.render_statement("onboarding_answers")}),
                 askers AS ({sql.render_statement("answer_vectors")}),
                 pool AS ({sql.render_statement("sme_vectors")})
            SELECT asker, 0, sme_id, similarity FROM ({sql.render_statement("look_alikes")})""",
        medium_data,
    )
    assert len(approx) == len(exact)
    _assert_high_recall(approx, exact)
