"""Tests for predicting a few pairs without shuffling the factors of all SMEs."""

import pytest

from offerloom.models.rating_model import SVD, RatingModel
from offerloom.operators import joins
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal


@pytest.mark.parametrize("n_words", [2, joins.SIEVE_WORDS])
def test_narrowed_model_prunes_smes_and_preserves_predictions(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    parameter_exprs = ["0 AS fold", "id / 2000 AS bias", "array(id / 1000) AS factors"]
    smes_df = spark.range(1_000).selectExpr("string(id) AS sme_id", *parameter_exprs)
    products_df = spark.range(3).selectExpr("id AS product_id", *parameter_exprs)
    query_pairs = [(str(n), n % 4) for n in range(0, 1_100, 55)] + [
        ("55", 3),
        (None, 1),
    ]
    pairs_df = create_small_df(spark, query_pairs, "sme_id string, product_id bigint")
    model = RatingModel(SVD, {0: 3.0}, smes_df, products_df)
    narrowed_model = model.narrowed_to(pairs_df)
    assert narrowed_model.smes.count() < 200
    assert_rows_equal(narrowed_model.predict(pairs_df), model.predict(pairs_df))
