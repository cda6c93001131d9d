"""Tests for predicting from neighbour lists without materialising or sorting per-neighbour rows."""

from offerloom.operators import joins
from offerloom.operators.baskets import baskets_of
from offerloom.recommenders.user_cf import predict_ratings
from offerloom.runtime import create_small_df
from offerloom.search.by_ratings import find_neighbour_lists, with_rating_vector_key
from tests.support import assert_rows_equal, make_ratings_df


def test_hash_join_partition_count_scales_with_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "HASHED_ROWS", 2)
    lookup_df = spark.range(10).selectExpr("id", "-id AS value")
    joined_df = joins.hash_join(spark.range(8, 12), lookup_df, ["id"], "left")
    assert joined_df.rdd.getNumPartitions() == 5
    assert_rows_equal(joined_df, [(8, -8), (9, -9), (10, None), (11, None)])


def test_predicts_without_sort_when_neighbours_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    baskets = {"a": {1: 3}, "b": {1: 3, 2: 5}, "c": {1: 4, 2: 2}}
    vectors_df = with_rating_vector_key(baskets_of(make_ratings_df(spark, baskets)))
    schema = "sme_id string, neighbour_id string, similarity double"
    scores_df = predict_ratings(
        create_small_df(spark, [("a", "b", 0.75), ("a", "c", 0.25)], schema), vectors_df
    )
    scores_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(scores_df, [("a", 2, None, 3.5, 2, 3.5)])


def test_neighbour_lists_exclude_self_at_any_rank(spark):
    vectors_df = with_rating_vector_key(
        baskets_of(make_ratings_df(spark, dict.fromkeys("abcd", {1: 4})))
    )
    neighbours_by_sme = {"a": "bc", "b": "ac", "c": "ab", "d": "ab"}
    expected = [(sme, list(ids), [1.0, 1.0]) for sme, ids in neighbours_by_sme.items()]
    assert_rows_equal(find_neighbour_lists(vectors_df, vectors_df, 2), expected)
