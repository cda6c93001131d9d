"""Tests for user-based CF prediction lists computed once per distinct rating vector."""

import random
from contextlib import nullcontext

import pyarrow as pa
import pytest

from offerloom.functions.arrays import rebatch_by_key
from offerloom.operators.baskets import baskets_of
from offerloom.recommenders import user_cf
from offerloom.runtime import materialise
from offerloom.search.by_ratings import (
    find_neighbours_by_ratings,
    with_rating_vector_key,
)
from tests.support import assert_rows_equal, make_ratings_df, tight_limits


@pytest.mark.parametrize("limits", [nullcontext, tight_limits])
def test_prediction_lists_match_per_sme_predictions(spark, limits):
    rng = random.Random(1)
    baskets = {
        f"s{n:03d}": {
            p: rng.choice([4, 5]) for p in rng.sample(range(5), rng.randint(1, 5))
        }
        for n in range(120)
    }
    ratings = make_ratings_df(spark, baskets)
    profiles = ratings.selectExpr(
        "sme_id", "if(sme_id < 's100', 'retail', NULL) AS sector"
    )
    rating_vectors = with_rating_vector_key(baskets_of(ratings), profiles.distinct())
    queries = rating_vectors.filter("sme_id NOT LIKE '%7'")
    per_sme_predictions = user_cf.predict_ratings(
        materialise(find_neighbours_by_ratings(queries, rating_vectors, 4, 1.2)),
        rating_vectors,
    )
    expected = user_cf.explode_top_predictions(
        user_cf.collect_prediction_lists(per_sme_predictions), None
    ).collect()
    assert len(expected) > 50
    with limits():
        prediction_lists = user_cf.predict_lists(queries, rating_vectors, 4, 1.2)
    assert_rows_equal(user_cf.explode_top_predictions(prediction_lists, None), expected)


def test_identical_smes_get_different_neighbours_when_only_one_is_in_top_k(spark):
    shared_ratings = {1: 5, 2: 5}
    ratings = make_ratings_df(
        spark,
        {
            "a": shared_ratings,
            "b": shared_ratings | {3: 2},
            "c": shared_ratings | {4: 2},
            "d": shared_ratings,
        },
    )
    profiles = ratings.selectExpr("sme_id", "'retail' AS sector").distinct()
    rating_vectors = with_rating_vector_key(baskets_of(ratings), profiles)
    top_predictions = user_cf.explode_top_predictions(
        user_cf.predict_lists(rating_vectors, rating_vectors, 2, 1.2), 5
    )
    actual = top_predictions.filter("sme_id IN ('a', 'd')").select(
        "sme_id", "rank", "product_id", "score"
    )
    assert_rows_equal(actual, [("a", 1, 3, 3.0), ("a", 2, 4, 3.0), ("d", 1, 3, 3.0)])


def test_rebatch_by_key_does_not_split_groups_across_batches():
    keys_per_batch = [[None, None, "a"], ["a"], [], ["a", "b", "c"], ["c"]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.string())}) for keys in keys_per_batch
    ]
    rebatched = [
        (batch["key"].to_pylist(), list(sizes))
        for batch, sizes in rebatch_by_key(batches, ["key"])
    ]
    assert rebatched == [([None, None], [2]), (list("aaab"), [3, 1]), (list("cc"), [2])]
