"""Jobs that evaluate the recommenders offline and estimate the business impact of their lift."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, size

from offerloom.evaluation import backtests, impact, metrics
from offerloom.functions.numeric import null_to_zero
from offerloom.models.biases import fit_baseline
from offerloom.models.factors import fit_nmf, fit_svd
from offerloom.models.neural import NeuralModel, fit_neural
from offerloom.models.rating_model import BASELINE, NMF, SVD, RatingModel
from offerloom.models.registry import ModelRegistry, Run
from offerloom.operators.catalogue import get_all_product_ids
from offerloom.operators.joins import bloom_prefilter
from offerloom.operators.ranking import top_products
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.operators.splits import TEST, TRAIN, side
from offerloom.operators.totals import scalar, sme_count
from offerloom.plans import preparation
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders import item_cf, user_cf
from offerloom.runtime import materialise, run_concurrently, create_small_df
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import ECONOMICS, LOG, REGISTRY
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table
from offerloom.sources.validation import InvalidInput

RECOMMENDERS = {
    "popularity": Recommenders.by_popularity,
    "user_cf": Recommenders.by_neighbours,
    "item_cf": Recommenders.by_items,
    "hybrid": Recommenders.by_hybrid,
    "blend": Recommenders.by_blend,
}
RATING_MODELS = (BASELINE, SVD, NMF, "neural")

# Deployment candidates, simplest first. This order is also the tie-breaker.
CANDIDATE_RECOMMENDERS = ("popularity", "user_cf", "item_cf", "hybrid")

SHORT_LIST, MEDIUM_LIST, LONG_LIST = 3, 5, 10


def full_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate a recommender by precision, recall, nDCG and coverage, and log the run.

    ``evaluation.model`` selects either a recommender or a rating model, which is fitted first.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    return _evaluate_and_log_models(portfolio, [settings.evaluation.model], store).drop(
        "model_name", "n_hits"
    )


def saved_model_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the rating models from prepared artefacts, and evaluate their recommendations.

    Artefacts are read from ``stored.folder``. If that setting is unset, they are prepared first.
    """
    store = Store(spark, output_dir)
    if not settings.stored.folder:
        preparation.prepare_model_inputs(spark, input_dir, store.folder, settings)
        settings = settings.updated(stored={"folder": store.folder})
    portfolio = Portfolio(spark, input_dir, settings)
    return _evaluate_and_log_models(portfolio, settings.evaluation.saved_models, store)


def _evaluate_and_log_models(
    portfolio: Portfolio, model_names: Sequence[str], store: Store
) -> DataFrame:
    """Compute ranking metrics for each model and cutoff, and log one run per model."""
    settings = portfolio.settings
    cutoffs = portfolio.settings.evaluation.cutoffs
    if not model_names or set(model_names) - {*RECOMMENDERS, *RATING_MODELS}:
        raise InvalidInput(
            f"Choose models from {', '.join([*RECOMMENDERS, *RATING_MODELS])}"
        )
    ground_truth, recommenders = _prepare_holdout_evaluation(portfolio)
    products = get_all_product_ids(portfolio.catalogue, portfolio.split)

    def evaluate(name: str) -> DataFrame:
        if name in RECOMMENDERS:
            ranked = RECOMMENDERS[name](recommenders, max(cutoffs))
        else:
            ranked = _fit_save_and_recommend(
                portfolio, name, store, ground_truth, max(cutoffs)
            )
        ranked = ranked.select("sme_id", "rank", "product_id").join(
            ground_truth, "sme_id", "left_semi"
        )
        ranked = materialise(ranked)
        accuracy = metrics.compute_mean_metrics(
            metrics.join_recommendations_to_truth(ground_truth, ranked),
            cutoffs,
            n_hits=metrics.n_hits,
            precision_at_k=metrics.precision,
            recall_at_k=metrics.recall,
            ndcg_at_k=metrics.ndcg,
        )
        n_hits = F.round(null_to_zero("n_hits") * col("n_smes")).cast("long")
        coverage = metrics.coverage_by_cutoff(ranked, products, cutoffs)
        return materialise(accuracy.withColumn("n_hits", n_hits).join(coverage, "k"))

    def build_run(name: str) -> Run:
        model_results = results.filter(col("model_name") == name).drop("model_name")
        metric_values = model_results.unpivot("k", None, "metric", "value").select(
            "metric", "k", "value"
        )
        parameters = asdict(settings).get(name, {}) | asdict(settings.evaluation)
        return Run(
            f"evaluate_{name}",
            parameters,
            [tuple(row) for row in metric_values.collect()],
        )

    results = _evaluate_each_model(model_names, evaluate)
    ModelRegistry(store).record_runs(*map(build_run, model_names))
    return results


def _fit_save_and_recommend(
    portfolio: Portfolio, model_name: str, store: Store, audience: DataFrame, n: int
) -> DataFrame:
    """Fit a model on all SMEs, save it, and return the top ``n`` products for the ``audience``.

    The audience filter is approximate, so the result may include a few other SMEs.
    """
    settings = portfolio.settings
    train = side(portfolio.split, TRAIN)
    model_store = store.inside(f"evaluated_models/{model_name}")
    if model_name == "neural":
        fit_neural(portfolio.split, settings.neural)[0].save(model_store)
        model = NeuralModel.load(model_store)
        join_key = col("sme_id").cast("string")
        return replace(
            model, smes=bloom_prefilter(model.smes, audience, [join_key])
        ).recommend(n)
    trainers = {
        BASELINE: lambda: fit_baseline(train, settings.baseline),
        SVD: lambda: fit_svd(train, settings.baseline, settings.svd),
        NMF: lambda: fit_nmf(train, settings.nmf),
    }
    trainers[model_name]().save(model_store)
    return (
        RatingModel.load(model_store)
        .narrowed_to(audience)
        .recommend(portfolio.catalogue, n)
    )


def model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the four recommenders on held-out ratings, and write the results as CSV."""
    portfolio = Portfolio(spark, input_dir, settings)
    results = _compare_recommenders(
        portfolio, CANDIDATE_RECOMMENDERS, settings.evaluation.comparison_cutoffs
    )
    return Store(spark, output_dir).export(
        "model_comparison", results.repartition(1), "csv"
    )


def blend_comparison(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the three-signal blend with the two collaborative filters that it builds on."""
    portfolio = Portfolio(spark, input_dir, settings)
    model_names = ["user_cf", "item_cf", "blend"]
    return _compare_recommenders(
        portfolio, model_names, settings.evaluation.comparison_cutoffs
    )


def lift_over_popularity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each recommender's lift over the popularity baseline, and select one to deploy."""
    comparison = _compare_recommenders(
        Portfolio(spark, input_dir, settings), CANDIDATE_RECOMMENDERS, [SHORT_LIST]
    )
    return impact.compute_lift_over_popularity(comparison, CANDIDATE_RECOMMENDERS)


def business_impact_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate incremental conversions and fee revenue from the hybrid's lift, and write JSON."""
    n_smes = sme_count(read_table(spark, input_dir, REGISTRY))
    lift = lift_over_popularity(spark, input_dir, settings)
    summary = impact.estimate_business_impact(lift, n_smes, settings.business)
    return Store(spark, output_dir).export("business_impact", summary, "json")


def revenue_opportunity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank products by annual revenue from incremental conversions, and write the result as CSV."""
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    summary = business_impact_summary(spark, input_dir, store.folder, settings)
    ranked = impact.revenue_by_product(
        summary, portfolio.table(ECONOMICS), portfolio.catalogue
    )
    return store.export("revenue_opportunity", ranked, "csv")


def ranking_metrics_per_sme(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute held-out item-based ranking metrics per SME, to identify poorly served SMEs."""
    ground_truth, recommenders = _prepare_holdout_evaluation(
        Portfolio(spark, input_dir, settings)
    )
    return metrics.join_recommendations_to_truth(
        ground_truth, recommenders.by_items(LONG_LIST)
    ).select(
        "sme_id",
        "relevant",
        "recommended",
        metrics.precision(MEDIUM_LIST).alias("precision_at_5"),
        metrics.recall(MEDIUM_LIST).alias("recall_at_5"),
        metrics.average_precision(MEDIUM_LIST).alias("average_precision"),
        metrics.ndcg(MEDIUM_LIST).alias("ndcg"),
        metrics.standard_ndcg(MEDIUM_LIST).alias("ndcg_standard"),
    )


def rating_error_by_model(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the prediction error and prediction coverage of four models on held-out ratings."""
    portfolio = Portfolio(spark, input_dir, settings)
    train = side(portfolio.split, TRAIN)
    test = side(portfolio.split, TEST)
    recommenders = Recommenders(portfolio, train, audience=test)
    k = settings.item_cf.n_neighbours
    baseline_scores, user_cf_scores, item_cf_scores = run_concurrently(
        lambda: fit_baseline(train, settings.baseline).predict(test),
        lambda: recommenders.neighbour_scores,
        lambda: item_cf.predict_ratings(
            test, recommenders.baskets, recommenders.similarities, k
        ),
    )
    scores_by_model = {
        "global_mean": test.withColumn("score", scalar(train, avg("rating"))),
        "baseline": baseline_scores.withColumnRenamed("prediction", "score"),
        "user_cf": test.join(user_cf_scores, PAIR_KEYS, "left"),
        "item_cf": test.join(item_cf_scores, PAIR_KEYS, "left"),
    }
    aggregates = [count("*").alias("n_test"), count("score").alias("n_predicted")]
    aggregates += metrics.rating_error_aggregates("score")
    return _union_named_tables(
        {name: df.agg(*aggregates) for name, df in scores_by_model.items()}
    )


def coverage_and_novelty(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the catalogue coverage and novelty of each recommender."""
    portfolio = Portfolio(spark, input_dir, settings)
    recommenders = Recommenders(portfolio, portfolio.ratings)

    def evaluate(name: str) -> DataFrame:
        ranked = RECOMMENDERS[name](recommenders, MEDIUM_LIST)
        return metrics.coverage_and_novelty(
            ranked, portfolio.ratings, portfolio.products
        )

    return _evaluate_each_model(["popularity", "user_cf", "item_cf"], evaluate)


def neighbourhood_size_sweep(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare held-out precision across neighbourhood sizes, using a single neighbour search."""
    sizes = list(settings.evaluation.neighbourhood_sizes)
    size_col = "n_neighbours"
    ground_truth, recommenders = _prepare_holdout_evaluation(
        Portfolio(spark, input_dir, settings)
    )
    scores = user_cf.predict_ratings(
        recommenders.kept_neighbours(max(sizes)), recommenders.tastes, sizes
    )
    ranked = top_products(scores, SHORT_LIST, ["sme_id", size_col])
    joined = metrics.join_recommendations_to_truth(
        ground_truth.withColumn(size_col, explode(lit(sizes))), ranked, [size_col]
    )
    results = joined.groupBy(size_col).agg(
        count("*").alias("n_smes"),
        count_if(size("recommended") > 0).alias("n_served"),
        *metrics.hit_aggregates(SHORT_LIST),
    )
    all_sizes = create_small_df(spark, zip(sizes), f"{size_col} int")
    return all_sizes.join(results, size_col, "left").fillna(
        0, ["n_smes", "n_served", "n_hits"]
    )


def monthly_retrain_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the item-based and popularity recommenders monthly, and test on the next month."""
    log = read_table(spark, input_dir, LOG)
    store = Store(spark, output_dir)
    return backtests.monthly_backtest(
        log, store, settings.item_cf.n_neighbours, SHORT_LIST
    )


def cold_start_backtest(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the cold-start recommender against the newest SMEs' adoptions, by sector."""
    portfolio = Portfolio(spark, input_dir, settings)
    features, ratings = run_concurrently(
        lambda: portfolio.features, lambda: portfolio.ratings
    )
    n_neighbours = settings.cold_start.n_neighbours
    return backtests.cold_start_backtest(features, ratings, n_neighbours, SHORT_LIST)


def _compare_recommenders(
    portfolio: Portfolio, model_names: Sequence[str], cutoffs: Sequence[int]
) -> DataFrame:
    """Compute held-out precision, nDCG and mean average precision per recommender and cutoff."""
    ground_truth, recommenders = _prepare_holdout_evaluation(portfolio)

    def evaluate(name: str) -> DataFrame:
        joined = metrics.join_recommendations_to_truth(
            ground_truth, RECOMMENDERS[name](recommenders, max(cutoffs))
        )
        return metrics.compute_mean_metrics(
            joined,
            cutoffs,
            precision_at_k=metrics.precision,
            ndcg_at_k=metrics.ndcg_of_cut_list,
            map_at_k=metrics.average_precision,
        )

    return _evaluate_each_model(model_names, evaluate)


def _prepare_holdout_evaluation(portfolio: Portfolio) -> tuple[DataFrame, Recommenders]:
    """Return the ground truth of evaluable SMEs, and recommenders using only training ratings."""
    ground_truth = materialise(metrics.build_ground_truth(portfolio.split))
    return ground_truth, Recommenders(
        portfolio, side(portfolio.split, TRAIN), audience=ground_truth
    )


def _union_named_tables(dfs_by_model: dict[str, DataFrame]) -> DataFrame:
    labelled = [
        df.select(lit(name).alias("model_name"), "*")
        for name, df in dfs_by_model.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def _evaluate_each_model(
    model_names: Sequence[str], measure: Callable[[str], DataFrame]
) -> DataFrame:
    """Evaluate the models concurrently, and union the results with a ``model_name`` column."""
    results = run_concurrently(*[partial(measure, name) for name in model_names])
    return _union_named_tables(dict(zip(model_names, results)))
