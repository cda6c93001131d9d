"""Tests that the audience filter is applied only once."""

from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal, make_ratings_df


def test_neighbour_recommendations_avoid_redundant_audience_join(
    spark, odd_data, capsys
):
    ratings = make_ratings_df(spark, {"a": {1: 3}, "b": {1: 3, 2: 5}, "c": {1: 4}})
    audience = create_small_df(spark, [("a",), ("a",), (None,)], "sme_id string")
    ranked = Recommenders(Portfolio(spark, odd_data), ratings, audience).by_neighbours(
        3
    )
    ranked.explain()
    assert "LeftSemi" not in capsys.readouterr().out
    assert_rows_equal(ranked.select("sme_id", "product_id", "score"), [("a", 2, 4.0)])
