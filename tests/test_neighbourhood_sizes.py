"""Tests for predicting at several neighbourhood sizes from a single neighbour list."""

from offerloom.operators.baskets import baskets_of
from offerloom.plans.assessment import neighbourhood_size_sweep
from offerloom.recommenders.user_cf import predict_ratings
from offerloom.runtime import create_small_df
from offerloom.search.by_ratings import with_rating_vector_key
from tests.support import assert_rows_equal, make_ratings_df


def test_neighbours_are_shuffled_once_for_all_sizes(spark, capsys):
    baskets = {"a": {1: 3}, "b": {1: 3, 2: 5}, "c": {1: 4, 2: 2}}
    vectors_df = with_rating_vector_key(baskets_of(make_ratings_df(spark, baskets)))
    schema = "sme_id string, rank int, neighbour_id string, similarity double"
    neighbours_df = create_small_df(
        spark, [("a", 1, "b", 0.75), ("a", 2, "c", 0.25)], schema
    )
    scores_df = predict_ratings(neighbours_df, vectors_df, [1, 2])
    scores_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("explode([1,2])") < plan.index("Join")
    assert_rows_equal(
        scores_df.select("n_neighbours", "product_id", "score"),
        [(1, 2, 4.0), (2, 2, 3.5)],
    )


def test_sweep_checkpoints_neighbour_lists_not_exploded_rows(
    spark, odd_data, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    neighbourhood_size_sweep(spark, odd_data)
    assert (
        "neighbour_ids" in checkpointed_columns
        and "neighbour_id" not in checkpointed_columns
    )
