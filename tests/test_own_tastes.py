"""Tests that a self-search scans the portfolio once to deduplicate its rating vectors."""

from offerloom.operators.baskets import baskets_of
from offerloom.search import by_ratings
from tests.support import assert_rows_equal, make_ratings_df


def test_skips_union_when_queries_and_candidates_are_identical(spark, capsys):
    baskets = {"a": {1: 4}, "b": {1: 4}, "c": {1: 4}, "d": {2: 5}}
    smes_df = by_ratings.with_rating_vector_key(
        baskets_of(make_ratings_df(spark, baskets))
    )
    vectors_df = by_ratings._deduplicate_rating_vectors(smes_df, smes_df, 2)
    vectors_df.explain()
    assert "Union" not in capsys.readouterr().out
    assert_rows_equal(
        vectors_df.select("members", "asks"), [(["a", "b"], True), (["d"], True)]
    )
