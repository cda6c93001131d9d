import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from offerloom.llm import queries
from offerloom.llm.codebooks import Codebooks
from offerloom.llm.multi_index import (
    MultiIndex,
    find_nearest_neighbours,
    clean_embeddings,
)
from offerloom.runtime import create_small_df
from offerloom.sources.tables import read_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_clustered_vectors(n_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(25, 9))[rng.integers(0, 25, n_rows)]
    return list(enumerate((vectors + 0.2 * rng.normal(size=vectors.shape)).tolist()))


def brute_force_top_k(rows, query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        scored = sorted(
            (-math.sumprod(query, v), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return expected


def compute_recall(result, expected) -> float:
    pairs = {(row.query_id, row.vec_id) for row in result.collect()}
    assert len(pairs) == len(expected)
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_traversal_visits_each_cell_once_by_ascending_total_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    cells = np.array(list(codebooks.traverse(query)))
    assert (
        cells.tolist()
        == np.argsort(np.add.outer(*codebooks.distances(query)), None).tolist()
    )
    assert codebooks.depths(query, cells).tolist() == list(range(1, 36))


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    rows = (
        read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sf_dir), brute_force_top_k(rows, 20, 20)
        )
        >= 0.95
    )


def test_depth_tuned_on_sample_queries_is_shallow_and_generalises(spark):
    rows = make_clustered_vectors(3_000)
    vectors = clean_embeddings(make_embeddings_df(spark, rows))
    index = MultiIndex.build(vectors, sample_rows=500)
    depth = index.depth_for(0.97, vectors.filter("vec_id % 50 = 1"), k=10)
    assert index.entries.count() == len(rows)
    assert depth < index.codebooks.n_cells / 5
    result = index.search(vectors.filter("vec_id % 20 = 0"), 10, depth)
    assert compute_recall(result, brute_force_top_k(rows, 20, 10)) >= 0.9


def test_full_recall_matches_brute_force_with_tied_vectors(spark, any_limits):
    rows = [
        (vec_id, [0.7] * 9 if vec_id % 3 == 0 else vector)
        for vec_id, vector in make_clustered_vectors(450)
    ]
    result = find_nearest_neighbours(
        make_embeddings_df(spark, rows), expr("vec_id % 20 = 0"), 8, recall=1
    )
    assert_rows_equal(result, brute_force_top_k(rows, 20, 8))


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 1.0]), (3, [3.0, 0.5]), (-20, [0.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [9.0, 9.0]),
        *zip(range(20, 200, 20), invalid_vectors),
    ]
    result = find_nearest_neighbours(
        make_embeddings_df(spark, rows), expr("vec_id % 20 = 0"), 20
    )
    assert_rows_equal(result, brute_force_top_k(valid_rows, 20, 20))


@pytest.mark.parametrize("rows", [[], [(0, [2.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    result = find_nearest_neighbours(
        make_embeddings_df(spark, rows), expr("vec_id = 0"), 5
    )
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert result.collect() == []
