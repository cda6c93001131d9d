"""Tests for the model registry and the training job that registers models."""

import json

import pytest

from offerloom.models.biases import fit_baseline
from offerloom.models.rating_model import RatingModel
from offerloom.models.registry import CHALLENGER, CHAMPION, ModelRegistry
from offerloom.plans import training
from offerloom.settings import DEFAULTS
from offerloom.sources.store import Store
from tests.support import assert_rows_equal, make_ratings_df, run_reference_sql


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(Store(spark, tmp_path))


def test_aliases_are_promoted_by_metric_and_survive_interrupted_registration(
    spark, registry, monkeypatch
):
    low_model, high_model = (
        fit_baseline(make_ratings_df(spark, {"a": {1: r}}), DEFAULTS.baseline)
        for r in (2, 5)
    )
    assert not registry.can_load("offers")
    assert registry.register("offers", low_model, rmse=0.7, mae=0.6) == 1
    assert registry.register("offers", high_model, rmse=0.9, mae=0.5) == 2
    registry.set_alias("offers", CHALLENGER, 2)
    registry.promote("rmse", lower_is_better=True)
    assert registry.load("offers").means == {0: 2.0}
    registry.promote("rmse", lower_is_better=False)
    aliases = registry.versions().select("version_no", "aliases")
    assert_rows_equal(aliases, [(1, []), (2, [CHALLENGER, CHAMPION])])

    def failing_save(*_):
        raise InterruptedError

    monkeypatch.setattr(RatingModel, "save", failing_save)
    with pytest.raises(InterruptedError):
        registry.register("offers", low_model, rmse=0.1)
    assert registry.versions().count() == 2
    assert registry.load("offers").means == {0: 5.0}

    registry.remove_alias("offers", CHALLENGER)
    with pytest.raises(LookupError, match=CHALLENGER):
        registry.load("offers", CHALLENGER)


def test_rejects_unknown_versions_and_metrics(registry):
    with pytest.raises(LookupError):
        registry.set_alias("offers", CHAMPION, 3)
    with pytest.raises(ValueError, match="accuracy"):
        registry.promote("accuracy", lower_is_better=False)


def test_training_registers_best_model_and_scoring_uses_it(
    spark, odd_data, tmp_path, registry
):
    result = training.train_and_register(spark, odd_data, str(tmp_path)).collect()
    models = {row.algorithm_name: row for row in result}
    _, folds = run_reference_sql("baseline_cross_validation", odd_data)
    assert models["baseline"][1:5] == pytest.approx(folds[0][4:])
    assert models["svd"].rmse_mean <= 1.15 * models["baseline"].rmse_mean
    best = min(result, key=lambda row: row.rmse_mean)
    assert_rows_equal(
        [row[5:] for row in result], [(True, 5, True), *[(False, None, False)] * 2]
    )
    assert (
        best.is_best and registry.load("east_offers").algorithm == best.algorithm_name
    )

    runs = {run.run_name: run for run in registry.runs().collect()}
    assert json.loads(runs["cross_validate_nmf"].parameters)["n_factors"] == 15
    metric_names = [metric.name for metric in runs["cross_validate_svd"].metrics]
    assert metric_names.count("fold_rmse") == 5 and "fit_time_s" in metric_names

    training.champion_batch_scoring(spark, odd_data, str(tmp_path))
    assert registry.version_of("east_offers_baseline", CHAMPION) == 1
    production_settings = DEFAULTS.updated(registry={"score_production": True})
    scored = training.champion_batch_scoring(
        spark, odd_data, str(tmp_path), production_settings
    )
    assert registry.version_of("east_offers", CHAMPION) == 5
    expected = registry.load("east_offers").predict(
        scored.select("sme_id", "product_id")
    )
    assert_rows_equal(
        scored,
        expected.withColumnRenamed("prediction", "rating_hat").select(scored.columns),
    )


def test_dry_run_registers_nothing_and_matches_mean_fold_errors(
    spark, small_data, tmp_path, registry
):
    settings = DEFAULTS.updated(registry={"register": False}, evaluation={"n_folds": 2})
    result = training.train_and_register(spark, small_data, str(tmp_path), settings)
    assert registry.versions().isEmpty()
    assert_rows_equal(result.select("version_no", "is_champion"), [(None, False)] * 3)
    fold_errors = training.fold_errors_by_model(spark, small_data, settings)
    mean_errors = fold_errors.groupBy("algorithm_name").avg("rmse", "mae")
    assert_rows_equal(
        result.select("algorithm_name", "rmse_mean", "mae_mean"), mean_errors
    )
