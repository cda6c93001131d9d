"""Tests for refitting models without rewriting unchanged or derivable data."""

from dataclasses import replace
from functools import partial

import pytest

from offerloom.models.factors import fit_nmf, fit_svd, load_rating_model
from offerloom.operators.ratings import split_by_feedback
from offerloom.runtime import create_small_df
from offerloom.settings import DEFAULTS
from offerloom.sources.store import Store
from tests.support import assert_rows_equal, make_ratings_df

PAIR_SCHEMA = "sme_id string, product_id bigint"


@pytest.mark.parametrize(
    "fit", [fit_nmf, partial(fit_svd, bias_settings=DEFAULTS.baseline)]
)
def test_compact_model_round_trips_without_storing_sme_factors(spark, fit, tmp_path):
    ratings_by_sme = {
        f"s{n}": {p: 1 + n * p % 5 for p in range(n % 7 + 1)} for n in range(20)
    }
    model = fit(
        make_ratings_df(spark, ratings_by_sme),
        settings=replace(DEFAULTS.nmf, max_passes=2),
    )
    store = Store(spark, tmp_path)
    model.compact().save(store)
    assert "factors" not in store.read("sme_parameters").columns
    loaded_model = load_rating_model(store)
    assert_rows_equal(loaded_model.entities(), model.entities())
    pairs_df = create_small_df(
        spark, [("s1", 5), ("s6", 99), ("new", 1), (None, 1), ("s2", None)], PAIR_SCHEMA
    )
    assert_rows_equal(
        loaded_model.narrowed_to(pairs_df).predict(pairs_df), model.predict(pairs_df)
    )


def test_split_by_feedback_separates_matched_and_unmatched_ratings(spark):
    feedback_df = create_small_df(
        spark, [("a", 1), ("a", 1), ("c", 2), (None, 2)], PAIR_SCHEMA
    )
    ratings_df = make_ratings_df(spark, {"a": {1: 5, 2: 4}, "b": {1: 3}})
    matched_df, unmatched_df = split_by_feedback(ratings_df, feedback_df)
    assert_rows_equal(matched_df, [("a", 1, 5.0)])
    assert_rows_equal(unmatched_df, [("a", 2, 4.0), ("b", 1, 3.0)])
