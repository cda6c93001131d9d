"""Tests for fitting and predicting without shuffling the ratings or the SME factors."""

import random
from dataclasses import replace
from functools import partial

import pytest

from offerloom.models.biases import fit_product_biases, compute_residual_baskets
from offerloom.models.factors import fit_nmf, fit_svd
from offerloom.models.rating_model import RatingModel
from offerloom.models.training_set import TrainingSet
from offerloom.operators.splits import expand_training_folds, with_fold
from offerloom.runtime import create_small_df
from offerloom.settings import DEFAULTS, BiasSettings
from tests.support import assert_rows_equal, make_ratings_df


@pytest.mark.parametrize(
    "fit", [fit_nmf, partial(fit_svd, bias_settings=DEFAULTS.baseline)]
)
def test_fitted_model_predictions_from_baskets_match_those_from_factors(
    spark, fit, capsys
):
    rng = random.Random(3)
    baskets = {
        f"s{n}": {p: rng.randint(1, 5) for p in range(n % 7 + 1)} for n in range(20)
    }
    folds_df = with_fold(make_ratings_df(spark, baskets | {"loner": {99: 4}}), 2)
    model = fit(
        expand_training_folds(folds_df, 2), settings=replace(DEFAULTS.nmf, max_passes=2)
    )
    unseen_pairs = [
        ("s6", 99, 1.0, 0),
        ("s6", 99, 1.0, 1),
        (None, 0, 1.0, 0),
        ("s6", None, 1.0, 0),
    ]
    pairs_df = folds_df.union(
        create_small_df(spark, unseen_pairs, folds_df.schema.toDDL())
    )
    model.predict(pairs_df).explain()
    assert "sme_rows" not in capsys.readouterr().out
    reference_model = RatingModel(
        model.algorithm, model.means, model.smes, model.products
    )
    assert_rows_equal(model.predict(pairs_df), reference_model.predict(pairs_df))


def test_residuals_are_computed_without_shuffle(spark, capsys):
    training_set = TrainingSet.of(
        make_ratings_df(spark, {"a": {1: 5, 2: 4}, "b": {1: 3}})
    )
    settings = BiasSettings(n_passes=1, product_damping=1.0, sme_damping=2.0)
    residuals_df = compute_residual_baskets(
        training_set, fit_product_biases(training_set, settings), settings
    )
    residuals_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(
        residuals_df.filter("sme_id = 'a'"), [("a", 0, [1, 2], [0.75, -0.25], 0.25)]
    )
