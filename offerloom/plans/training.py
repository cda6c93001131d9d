"""Jobs that train, register and apply models."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, avg, col, count, lit

from offerloom.evaluation.cross_validation import SUMMARY_COLUMNS, Folds, cross_validate
from offerloom.evaluation.metrics import rating_error_aggregates
from offerloom.functions.dates import week_start
from offerloom.models.biases import fit_baseline
from offerloom.models.factors import fit_nmf, fit_svd
from offerloom.models.neural import NEURAL_MODEL_NAME, fit_neural
from offerloom.models.projection import add_pca_projection
from offerloom.models.rating_model import BASELINE, NMF, SVD, RatingModel
from offerloom.models.registry import CHALLENGER, CHAMPION, ModelRegistry, Run
from offerloom.models.training_set import TrainingSet
from offerloom.operators.baskets import baskets_of
from offerloom.operators.ratings import (
    PAIR_KEYS,
    WITHDRAWN_RATING,
    get_latest_feedback,
    split_by_feedback,
    get_valid_feedback,
    apply_feedback,
)
from offerloom.operators.splits import TEST, TRAIN, side, stratified_split
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import materialise, run_concurrently, create_small_df
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import FEEDBACK, MODEL_VERSIONS
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table
from offerloom.sources.validation import InvalidInput

logger = logging.getLogger(__name__)


class _CandidateModel(NamedTuple):
    fit: Callable[[DataFrame | TrainingSet], RatingModel]
    parameters: dict


def train_and_register(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate three rating models, refit and register the best, and promote the champion.

    If ``registry.register`` is disabled, the job stops after cross-validation.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    registry_settings = settings.registry
    registry = ModelRegistry(Store(spark, output_dir))
    candidates = _build_candidate_models(settings)
    n_folds = settings.evaluation.n_folds
    validate = partial(
        _run_cross_validation, Folds.of(portfolio.ratings, n_folds), n_folds
    )
    runs = run_concurrently(*[partial(validate, *item) for item in candidates.items()])
    registry.record_runs(*runs)
    summaries = {name: run.summary() for name, run in zip(candidates, runs)}
    best_name = min(summaries, key=lambda name: summaries[name]["rmse_mean"])

    version_no, is_champion = None, False
    if registry_settings.register:
        registry.start_from(portfolio.table(MODEL_VERSIONS))
        model = candidates[best_name].fit(portfolio.ratings)
        metrics = summaries[best_name]["rmse_mean"], summaries[best_name]["mae_mean"]
        version_no = registry.register(registry_settings.model_name, model, *metrics)
        registry.promote(
            registry_settings.metric,
            registry_settings.lower_is_better,
            registry_settings.model_name,
        )
        is_champion = (
            registry.version_of(registry_settings.model_name, CHAMPION) == version_no
        )
        logger.info(
            "Registered %s as %s version %d",
            best_name,
            registry_settings.model_name,
            version_no,
        )

    outcomes = {best_name: (True, version_no, is_champion)}
    rows = [
        (
            name,
            *map(summary.get, SUMMARY_COLUMNS),
            *outcomes.get(name, (False, None, False)),
        )
        for name, summary in summaries.items()
    ]
    schema = """
        algorithm_name string, rmse_mean double, rmse_std double, mae_mean double, mae_std double,
        is_best boolean, version_no int, is_champion boolean"""
    return create_small_df(spark, rows, schema)


def fold_errors_by_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each rating model's per-fold RMSE and MAE, to compare stability across folds."""
    ratings = Folds.of(
        Portfolio(spark, input_dir, settings).ratings, settings.evaluation.n_folds
    )

    def compute_fold_errors(name: str, candidate: _CandidateModel) -> DataFrame:
        fold_metrics = cross_validate(ratings, candidate.fit)
        return fold_metrics.select(
            lit(name).alias("algorithm_name"), "fold", "n_test", "rmse", "mae"
        )

    error_dfs = run_concurrently(
        *[
            partial(compute_fold_errors, *item)
            for item in _build_candidate_models(settings).items()
        ]
    )
    return reduce(DataFrame.unionByName, error_dfs)


def _build_candidate_models(settings: Settings) -> dict[str, _CandidateModel]:
    """Return the candidate models by algorithm name, in tie-break order."""
    return {
        SVD: _CandidateModel(
            partial(fit_svd, bias_settings=settings.baseline, settings=settings.svd),
            asdict(settings.baseline) | asdict(settings.svd),
        ),
        NMF: _CandidateModel(
            partial(fit_nmf, settings=settings.nmf), asdict(settings.nmf)
        ),
        BASELINE: _CandidateModel(
            partial(fit_baseline, settings=settings.baseline), asdict(settings.baseline)
        ),
    }


def _run_cross_validation(
    ratings: Folds, n_folds: int, name: str, candidate: _CandidateModel
) -> Run:
    start_time = time.monotonic()
    fold_rows = cross_validate(ratings, candidate.fit).collect()
    if not fold_rows:
        raise InvalidInput("There are too few ratings to cross-validate")
    metrics = [(column, None, fold_rows[0][column]) for column in SUMMARY_COLUMNS]
    metrics += [
        (f"fold_{e}", row.fold, row[e]) for row in fold_rows for e in ("rmse", "mae")
    ]
    metrics.append(("fit_time_s", None, time.monotonic() - start_time))
    return Run(
        f"cross_validate_{name}", candidate.parameters | {"n_folds": n_folds}, metrics
    )


def promote_champion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Promote each model's best version by ``registry.metric`` and return all versions."""
    previous_versions = read_table(spark, input_dir, MODEL_VERSIONS)
    registry = ModelRegistry(Store(spark, output_dir))
    registry.start_from(previous_versions)
    registry.promote(settings.registry.metric, settings.registry.lower_is_better)
    versions = registry.versions().join(
        previous_versions.select("run_id", "current_alias"), "run_id", "left"
    )
    return versions.select(
        "model_name",
        "version_no",
        "run_id",
        "rmse",
        array_contains("aliases", CHAMPION).alias("is_champion"),
        col("current_alias").eqNullSafe(CHAMPION).alias("was_champion"),
        array_contains("aliases", CHALLENGER).alias("is_challenger"),
    )


def champion_batch_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the feedback table's SME-product pairs with the saved champion and write the result.

    By default, the champion is a baseline fitted on all ratings and registered under a separate
    model name. If ``registry.score_production`` is set, the champion of ``registry.model_name`` is
    used instead and nothing is fitted. Neither mode changes the production model's aliases.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    registry = ModelRegistry(store)
    name = settings.registry.model_name
    if not settings.registry.score_production:
        name = f"{name}_{BASELINE}"
        version_no = registry.register(
            name, fit_baseline(portfolio.ratings, settings.baseline)
        )
        registry.set_alias(name, CHAMPION, version_no)
    elif not registry.can_load(name):
        raise InvalidInput(f"{name} has no saved champion to score with")
    pairs = portfolio.table(FEEDBACK).select(PAIR_KEYS).distinct()
    predictions = (
        registry.load(name).predict(pairs).withColumnRenamed("prediction", "rating_hat")
    )
    return store.write(
        "predictions",
        predictions.select(*PAIR_KEYS, "rating_hat", "sme_known", "product_known"),
    )


def bias_baseline(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the baseline model: a global mean plus a damped bias for each SME and each product."""
    ratings = Portfolio(spark, input_dir, settings).ratings
    global_bias = ratings.agg(
        lit("global").alias("kind"),
        lit("all").alias("entity_id"),
        count("*").alias("n_ratings"),
        avg("rating").alias("bias"),
    )
    return global_bias.unionByName(
        fit_baseline(ratings, settings.baseline).entities().drop("factors")
    )


def baseline_cross_validation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate the baseline model over reproducible folds."""
    fit = partial(fit_baseline, settings=settings.baseline)
    ratings = Portfolio(spark, input_dir, settings).ratings
    return cross_validate(Folds.of(ratings, settings.evaluation.n_folds), fit)


def latent_factor_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the latent-factor model, and predict training and held-out ratings."""
    split = Portfolio(spark, input_dir, settings).split
    model = fit_svd(side(split, TRAIN), settings.baseline, settings.svd)
    saved_model = model.save(Store(spark, output_dir).inside("held_out_factor_model"))
    return saved_model.predict(split).select(
        *PAIR_KEYS, "split", "rating", "prediction"
    )


def drift_triggered_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the serving factor model on each week's feedback and refit it when it drifts.

    Each week's feedback is evaluated before it is used for training. If the weekly RMSE differs
    from the held-out RMSE by more than ``monitoring.max_rmse_drift``, a new version is trained for
    the following week.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    registry = ModelRegistry(store)
    name = f"{settings.registry.model_name}_monitored"

    def evaluate(model: RatingModel, ratings: DataFrame) -> Row:
        return (
            model.narrowed_to(ratings)
            .predict(ratings)
            .agg(*rating_error_aggregates())
            .first()
        )

    def fit_and_register(
        version_no: int, ratings: DataFrame
    ) -> tuple[RatingModel, tuple]:
        split = materialise(stratified_split(ratings, settings.evaluation.test_share))
        model = fit_svd(side(split, TRAIN), settings.baseline, settings.svd)
        metrics = evaluate(model, side(split, TEST))
        saved_model = registry.load(
            name, registry.register(name, model.compact(), *metrics)
        )
        return saved_model, (version_no, split.count(), metrics.rmse)

    feedback = get_valid_feedback(portfolio.table(FEEDBACK)).distinct()
    feedback = materialise(feedback.withColumn("week", week_start(col("rated_at"))))
    observed = feedback.filter(col("rating") != WITHDRAWN_RATING)
    affected_ratings, unaffected_ratings = split_by_feedback(
        portfolio.lazy_ratings, feedback
    )
    (model, version_info), decisions = (
        fit_and_register(1, unaffected_ratings.unionByName(affected_ratings)),
        [],
    )
    for week, n_observed in sorted(observed.groupBy("week").count().collect()):
        rmse = evaluate(model, observed.filter(col("week") == week)).rmse
        version_no, _, baseline_rmse = version_info
        drift = 0.0 if None in (rmse, baseline_rmse) else abs(rmse - baseline_rmse)
        needs_refit = drift > settings.monitoring.max_rmse_drift
        decisions.append((week, n_observed, *version_info, rmse, needs_refit))
        if needs_refit:
            latest_feedback = get_latest_feedback(feedback.filter(col("week") <= week))
            updated_ratings = materialise(
                apply_feedback(affected_ratings, latest_feedback).drop("origin")
            )
            model, version_info = fit_and_register(
                version_no + 1, unaffected_ratings.unionByName(updated_ratings)
            )
    schema = """
        week_start date, n_observed bigint, version_no int, n_ratings bigint,
        baseline_rmse double, rmse double, refitted boolean"""
    return store.write_rows("drift_decisions", decisions, schema)


def nonnegative_factors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the NMF model, and return its factors, which are interpretable as preferences."""
    model = fit_nmf(Portfolio(spark, input_dir, settings).ratings, settings.nmf)
    return (
        model.save(Store(spark, output_dir).inside("nonnegative_model"))
        .entities()
        .drop("bias")
    )


def factor_top_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the latent-factor model, and rank the top catalogue products for every SME."""
    portfolio = Portfolio(spark, input_dir, settings)
    model = fit_svd(portfolio.ratings, settings.baseline, settings.svd)
    saved_model = model.save(Store(spark, output_dir).inside("factor_model"))
    return _recommend_with_own_ratings(
        partial(saved_model.recommend, portfolio.catalogue), portfolio.ratings, settings
    )


def latent_space_projection(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project product factors onto two principal components to visualise product clusters."""
    model = fit_svd(
        Portfolio(spark, input_dir, settings).ratings, settings.baseline, settings.svd
    )
    return add_pca_projection(
        model.products.select("product_id", "n_ratings", "factors")
    )


def neural_cf_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and register the neural recommender, and predict training and held-out ratings."""
    registry = ModelRegistry(Store(spark, output_dir))
    predictions = _train_neural(Portfolio(spark, input_dir, settings), registry)
    return predictions.select(*PAIR_KEYS, "split", "rating", "prediction")


def neural_cf_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank products for every SME using the saved neural champion.

    A model is trained only if the registry has none yet.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    registry = ModelRegistry(Store(spark, output_dir))
    if not registry.can_load(_neural_model_name(settings)):
        _train_neural(portfolio, registry)
    model = registry.load(_neural_model_name(settings))
    return _recommend_with_own_ratings(
        model.recommend, side(portfolio.split, TRAIN), settings
    )


def _neural_model_name(settings: Settings) -> str:
    return f"{settings.registry.model_name}_{NEURAL_MODEL_NAME}"


def _train_neural(portfolio: Portfolio, registry: ModelRegistry) -> DataFrame:
    settings = portfolio.settings
    model, history = fit_neural(portfolio.split, settings.neural)
    losses = [
        (name, loss.pass_no, getattr(loss, name))
        for loss in history
        for name in ("train_loss", "validation_loss")
    ]
    predictions, _ = run_concurrently(
        lambda: materialise(model.predict(portfolio.split)),
        lambda: registry.record_runs(
            Run(f"train_{NEURAL_MODEL_NAME}", asdict(settings.neural), losses)
        ),
    )
    metrics = side(predictions, TEST).agg(*rating_error_aggregates()).first()
    name = _neural_model_name(settings)
    registry_settings = settings.registry
    registry.register(name, model, *metrics)
    registry.promote(registry_settings.metric, registry_settings.lower_is_better, name)
    return predictions


def default_probability(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the default-probability model on nine profile features, and score each SME."""
    portfolio = Portfolio(spark, input_dir)
    portfolio.default_model.save(Store(spark, output_dir).inside("default_model"))
    predictions = portfolio.default_model.predict(portfolio.features)
    return predictions.select("sme_id", "has_default", "default_probability")


def _recommend_with_own_ratings(
    recommend: Callable, ratings: DataFrame, settings: Settings
) -> DataFrame:
    """Return a model's recommendations, with ``own_rating`` set for products the SME holds."""
    list_settings = settings.lists
    ranked = recommend(
        list_settings.n_recommended,
        baskets_of(ratings) if list_settings.exclude_held else None,
    )
    own_ratings = ratings.withColumnRenamed("rating", "own_rating")
    return ranked.join(own_ratings, PAIR_KEYS, "left").select(
        *ranked.columns, "own_rating"
    )
