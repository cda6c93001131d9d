"""Tests for trained models: held-out accuracy, parity with NumPy references and persistence."""

import random
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, explode, lit

from offerloom.functions.arrays import cross_entropy, sigmoid
from offerloom.models.default_risk import PREDICTORS, DefaultModel
from offerloom.models.factors import fit_nmf, fit_svd
from offerloom.models.network import Network
from offerloom.models.neural import fit_neural
from offerloom.models.rating_model import RatingModel
from offerloom.models.registry import ModelRegistry
from offerloom.plans import assessment, preparation, training
from offerloom.plans.portfolio import Portfolio
from offerloom.settings import DEFAULTS, BiasSettings, NeuralSettings
from offerloom.sources.schemas import FEEDBACK, LOG
from offerloom.sources.store import Store
from tests.support import (
    assert_rows_equal,
    make_event,
    make_feedback,
    make_ratings_df,
    tight_limits,
    write_table,
)


def _compute_rmse_ratios(predictions_pdf: pd.DataFrame) -> pd.Series:
    """Return each split's RMSE divided by that of a baseline predicting the training mean."""
    train_mean = predictions_pdf.query("split == 'train'").rating.mean()
    estimates_pdf = pd.DataFrame(
        {"model": predictions_pdf.prediction, "plain": train_mean}
    )
    mse = (
        (estimates_pdf.sub(predictions_pdf.rating, axis=0) ** 2)
        .groupby(predictions_pdf.split)
        .mean()
    )
    return np.sqrt(mse.model / mse.plain)


def _assert_ranked_by_predictions(ranked_df, model, product_ids: list[int]) -> None:
    pairs_df = (
        ranked_df.select("sme_id")
        .distinct()
        .withColumn("product_id", explode(lit(product_ids)))
    )
    scores_pdf = model.predict(pairs_df).toPandas().round({"prediction": 9})
    top_pdf = scores_pdf.sort_values(
        ["prediction", "product_id"], ascending=[False, True]
    )
    top_pdf = top_pdf.assign(rank=top_pdf.groupby("sme_id").cumcount() + 1).query(
        "rank <= 5"
    )
    expected = top_pdf[["sme_id", "rank", "product_id", "prediction"]].values.tolist()
    assert_rows_equal(
        ranked_df.select("sme_id", "rank", "product_id", "score"), expected
    )


def test_latent_factors_outperform_mean_baseline_on_held_out_ratings(
    spark, medium_data, tmp_path
):
    result_df = training.latent_factor_predictions(spark, medium_data, str(tmp_path))
    predictions_pdf = result_df.toPandas()
    assert predictions_pdf.prediction.between(1, 5).all()
    assert (
        _compute_rmse_ratios(predictions_pdf) < pd.Series({"test": 1.0, "train": 0.9})
    ).all()
    cold_start_pdf = predictions_pdf[
        ~predictions_pdf.sme_id.isin(predictions_pdf.query("split == 'train'").sme_id)
    ]
    assert (cold_start_pdf.groupby("product_id").prediction.nunique() == 1).all()
    loaded_model = RatingModel.load(Store(spark, tmp_path / "held_out_factor_model"))
    assert_rows_equal(
        loaded_model.predict(result_df.drop("prediction")).select(result_df.columns),
        result_df,
    )


def test_factor_top_products_match_saved_model_ranking(spark, odd_data, tmp_path):
    ranked_df = training.factor_top_products(spark, odd_data, str(tmp_path))
    portfolio = Portfolio(spark, odd_data)
    model = RatingModel.load(Store(spark, tmp_path / "factor_model"))
    product_ids = [row.product_id for row in portfolio.catalogue.collect()]
    _assert_ranked_by_predictions(ranked_df, model, product_ids)
    assert ranked_df.agg(avg("own_rating")).first()[0] > model.means[0]
    unrated_df = model.recommend(portfolio.catalogue, 5, portfolio.baskets)
    assert unrated_df.join(portfolio.ratings, ["sme_id", "product_id"]).isEmpty()


def test_nonnegative_factors_reconstruct_ratings(spark, odd_data):
    factors_pdf = training.nonnegative_factors(spark, odd_data).toPandas()
    assert (
        np.stack(factors_pdf.factors).shape[1] == 15
        and np.stack(factors_pdf.factors).min() >= 0
    )
    factors = factors_pdf.set_index(["kind", "entity_id"]).factors
    ratings_pdf = Portfolio(spark, odd_data).ratings.toPandas()
    sme_factors = factors["sme"][ratings_pdf.sme_id]
    product_factors = factors["product"][ratings_pdf.product_id.map(str)]
    fitted = np.clip(
        (np.stack(sme_factors) * np.stack(product_factors)).sum(axis=1), 1, 5
    )
    assert (
        _compute_rmse_ratios(ratings_pdf.assign(split="train", prediction=fitted))[
            "train"
        ]
        < 0.9
    )
    assert factors_pdf.n_ratings.sum() == 2 * len(ratings_pdf)


@pytest.mark.parametrize(
    "fit", [fit_nmf, partial(fit_svd, bias_settings=BiasSettings(n_passes=1))]
)
def test_fits_factors_when_products_exceed_broadcast_limit(spark, fit):
    rng = random.Random(8)
    rating_vectors = [[5, 5, 4, 1, 1, 2], [1, 2, 1, 5, 4, 5]]
    ratings_df = make_ratings_df(
        spark,
        {
            f"s{n}": {p: rating_vectors[n % 2][p] for p in rng.sample(range(6), 4)}
            for n in range(40)
        },
    )
    settings = replace(DEFAULTS.nmf, max_passes=6)
    with tight_limits():
        predictions = fit(ratings_df, settings=settings).predict(ratings_df).toArrow()
    assert (
        _compute_rmse_ratios(predictions.to_pandas().assign(split="train"))["train"]
        < 0.3
    )
    assert_rows_equal(
        predictions, fit(ratings_df, settings=settings).predict(ratings_df)
    )


def _make_large_catalogue_ratings(spark, n_products: int):
    """Generate ten ratings per SME, including one for a product that every SME rates."""
    product_expr = "CASE WHEN id % 10 = 0 THEN -1 ELSE id END AS product_id"
    columns = [
        "CAST(id DIV 10 AS string) AS sme_id",
        product_expr,
        "1d + id % 5 AS rating",
    ]
    return spark.range(n_products * 10 // 9 + 10).selectExpr(*columns)


def test_fits_factors_for_five_thousand_products(spark):
    model = fit_nmf(
        _make_large_catalogue_ratings(spark, 5_000), replace(DEFAULTS.svd, max_passes=1)
    )
    assert model.products.count() > 5_000


def test_neural_model_has_no_product_limit_and_is_independent_of_partitioning(spark):
    split_df = _make_large_catalogue_ratings(spark, 62_501).withColumn(
        "split", lit("train")
    )
    settings = NeuralSettings(max_passes=1, batch_size=4_096)
    conf_key = "spark.sql.shuffle.partitions"
    sample_df = split_df.where("sme_id < '11'")
    original_partitions = spark.conf.get(conf_key)
    model, _ = fit_neural(split_df, settings)
    assert model.products.count() > 62_501
    try:
        spark.conf.set(conf_key, "7")
        repartitioned_model, _ = fit_neural(split_df.repartition(5), settings)
    finally:
        spark.conf.set(conf_key, original_partitions)
    assert_rows_equal(repartitioned_model.predict(sample_df), model.predict(sample_df))


def test_drift_triggers_refit_for_following_week(spark, tmp_path):
    events = [make_event(n, f"s{n // 4}", n % 4, "approved") for n in range(40)]
    write_table(tmp_path, LOG, events)
    feedback = [(4.0, 5), (4.0, 6), (1.0, 12), (0.0, 13), (9.0, 13)]
    write_table(
        tmp_path,
        FEEDBACK,
        [make_feedback(n, f"s{n}", 0, *row) for n, row in enumerate(feedback)],
    )
    weekly_df = training.drift_triggered_refit(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    stable_week = (date(2026, 1, 5), 2, 1, 40, 0.0, 0.0)
    drifted_week = (date(2026, 1, 12), 1, 1, 40, 0.0, 3.0)
    assert_rows_equal(weekly_df, [(*stable_week, False), (*drifted_week, True)])
    assert ModelRegistry(Store(spark, tmp_path / "out")).can_load(
        "east_offers_monitored", 2
    )


def test_saved_models_are_evaluated_from_artefacts_only(spark, small_data, tmp_path):
    preparation.prepare_model_inputs(spark, small_data, str(tmp_path))
    settings = DEFAULTS.updated(
        stored={"folder": str(tmp_path)}, evaluation={"saved_models": ["baseline"]}
    )
    result_df = assessment.saved_model_evaluation(
        spark, "nowhere", str(tmp_path), settings
    )

    store = Store(spark, tmp_path)
    train_pdf, test_pdf = [
        store.read(f"{name}_ratings").toPandas() for name in ("train", "test")
    ]
    relevant_pdf = test_pdf[
        (test_pdf.rating >= 3) & test_pdf.sme_id.isin(train_pdf.sme_id)
    ]
    model = RatingModel.load(store.inside("evaluated_models/baseline"))
    hit_ranks = (
        model.recommend(store.read("item_features"), 10)
        .toPandas()
        .merge(relevant_pdf)["rank"]
    )
    n_smes = relevant_pdf.sme_id.nunique()
    expected = [
        (k, n_smes, sum(hit_ranks <= k), sum(hit_ranks <= k) / k / n_smes)
        for k in (1, 5, 10)
    ]
    assert_rows_equal(
        result_df.select("k", "n_smes", "n_hits", "precision_at_k"), expected
    )


def test_latent_space_projection_matches_pca_of_product_factors(spark, small_data):
    products_pdf = training.latent_space_projection(spark, small_data).toPandas()
    factors = np.stack(products_pdf.factors)
    left_vectors, singular_values, _ = np.linalg.svd(
        factors - factors.mean(axis=0), full_matrices=False
    )
    coordinates = (left_vectors * singular_values)[:, :2]
    np.testing.assert_allclose(
        abs(products_pdf[["pc1", "pc2"]]), abs(coordinates), atol=1e-8
    )
    explained_variance_ratio = singular_values[:2] ** 2 / (singular_values**2).sum()
    np.testing.assert_allclose(
        products_pdf[["explained_1", "explained_2"]].iloc[0], explained_variance_ratio
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    settings = NeuralSettings(embedding_size=3, hidden_layers=(5, 4), dropout=0.0)
    base_network = Network(settings, np.array([1, 2]))
    network = base_network.with_weights(rng.normal(size=len(base_network.weights)))
    sme_embeddings = rng.normal(size=(4, 6))
    targets = rng.random(4)
    product_indices = np.array([0, 1, 1, 0])

    def compute_loss(values: np.ndarray) -> float:
        weights, embeddings = np.split(values, [len(network.weights)])
        logits = network.with_weights(weights).logits(
            embeddings.reshape(sme_embeddings.shape), product_indices
        )
        return cross_entropy(logits, targets).sum()

    params = np.append(network.weights, sme_embeddings)
    numerical_gradients = [
        (compute_loss(params + h) - compute_loss(params - h)) / 2e-6
        for h in 1e-6 * np.eye(len(params))
    ]
    gradients = network.gradients(sme_embeddings, product_indices, targets, rng)
    np.testing.assert_allclose(np.append(*gradients), numerical_gradients, atol=1e-6)


def test_neural_model_learns_stops_early_and_serves_from_registry(
    spark, small_data, tmp_path, monkeypatch
):
    predictions_pdf = training.neural_cf_training(
        spark, small_data, str(tmp_path)
    ).toPandas()
    assert predictions_pdf.prediction.between(1, 5).all()
    assert (_compute_rmse_ratios(predictions_pdf) < 1).all()

    registry = ModelRegistry(Store(spark, tmp_path))
    metrics = registry.runs().first().metrics
    losses = [metric.value for metric in metrics if metric.name == "validation_loss"]
    assert len(losses) == np.argmin(losses) + 1 + DEFAULTS.neural.patience

    monkeypatch.delattr(training, "fit_neural")
    ranked_df = training.neural_cf_recommendations(spark, small_data, str(tmp_path))
    train_pdf = predictions_pdf.query("split == 'train'")
    model = registry.load("east_offers_neural_cf")
    _assert_ranked_by_predictions(
        ranked_df, model, train_pdf.product_id.unique().tolist()
    )
    assert ranked_df.count() == 5 * train_pdf.sme_id.nunique()
    assert ranked_df.agg(avg("own_rating")).first()[0] > train_pdf.rating.mean()


def test_default_probabilities_match_l2_regularised_logistic_regression(
    spark, odd_data, tmp_path
):
    result_df = training.default_probability(spark, odd_data, str(tmp_path))
    model = DefaultModel.load(Store(spark, tmp_path / "default_model"))
    scored_df = model.predict(Portfolio(spark, odd_data).features)
    assert_rows_equal(scored_df.select(result_df.columns), result_df)

    smes_pdf = model.encoder.with_codes(scored_df).toPandas()
    inputs = np.column_stack(
        [np.ones(len(smes_pdf)), smes_pdf[list(PREDICTORS)].fillna(0)]
    )
    weights = np.zeros(10)
    penalty = np.diag([0.0] + [1.0] * 9)
    for _ in range(20):
        probabilities = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probabilities - smes_pdf.has_default) + penalty @ weights
        weights -= np.linalg.solve(
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + penalty,
            gradient,
        )
    np.testing.assert_allclose(smes_pdf.default_probability, probabilities, atol=1e-5)


def test_single_class_labels_give_probability_zero_or_one(spark, odd_data):
    portfolio = Portfolio(spark, odd_data)
    for label in (0, 1):
        features_df = portfolio.features.withColumn("has_default", lit(label))
        scored_df = DefaultModel.fit(portfolio.encoder, features_df).predict(
            features_df
        )
        assert_rows_equal(
            scored_df.select("default_probability").distinct(), [(float(label),)]
        )
