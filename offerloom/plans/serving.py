"""Jobs that route each SME or request to a recommender and write the recommendations."""

import logging
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators.baskets import (
    baskets_of,
    is_new_product,
    add_smes_without_baskets,
)
from offerloom.operators.encoding import onboarding_answers
from offerloom.operators.ranking import top_products
from offerloom.operators.ratings import invalid_feedback
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders import hybrid, popularity, routing, user_cf
from offerloom.recommenders.serving import answer_requests
from offerloom.recommenders.snapshot import Snapshot
from offerloom.runtime import materialise, run_concurrently
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import FEEDBACK, REQUESTS
from offerloom.sources.store import Store

logger = logging.getLogger(__name__)

N_OFFERS = 3


def serve_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Serve a batch of requests, using user-based CF for existing SMEs and profiles for new ones.

    ``requests`` defaults to the requests table in ``input_dir``. A request that cannot be served
    gets an error status and never fails the batch. If ``stored.snapshot`` is set, no model is
    fitted and no other input table is read.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    requests = portfolio.table(REQUESTS) if requests is None else requests
    if settings.stored.snapshot:
        results = Snapshot.load(Store(spark, settings.stored.snapshot)).answer(requests)
    else:
        models = Recommenders(portfolio, audience=requests)
        new_profiles = onboarding_answers(requests)
        scores = run_concurrently(
            lambda: models.neighbour_scores,
            lambda: portfolio.look_alikes.score_requests(new_profiles, models.tastes),
        )
        results = answer_requests(requests, models.tastes, *scores, portfolio.catalogue)
    responses = Store(spark, output_dir).write("responses", results)
    error_counts = (
        responses.filter(col("status") != HTTPStatus.OK.value).groupBy("status").count()
    )
    for status, n_requests in sorted(error_counts.collect()):
        logger.warning("Refused %d requests with status %d", n_requests, status)
    return responses


def serving_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the user-based CF and cold-start models, save a snapshot and return its SME table."""
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    models = Recommenders(portfolio)
    fitted_models = run_concurrently(
        lambda: models.neighbour_lists(settings.user_cf.n_neighbours),
        lambda: portfolio.look_alikes,
    )
    Snapshot.of(
        portfolio.features, models.tastes, *fitted_models, portfolio.catalogue
    ).save(store)
    return Snapshot.load(store).smes.withColumnRenamed("products", "product_ids")


def point_in_time_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve each request from a snapshot and the feedback received before the request.

    The snapshot is loaded from ``stored.snapshot``. If that is unset, a new one is saved first.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    if not settings.stored.snapshot:
        serving_snapshot(spark, input_dir, store.folder, settings)
    snapshot = Snapshot.load(Store(spark, settings.stored.snapshot or store.folder))
    feedback = portfolio.table(FEEDBACK)
    store.write("invalid_feedback", invalid_feedback(feedback))
    responses = snapshot.answer_as_of(portfolio.table(REQUESTS), feedback)
    columns = ["request_id", "rank", "status", "product_id", "score", "n_similar"]
    return store.write("timely_responses", responses.select(columns))


def serving_mode_routing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each SME a serving mode based on the number of products in its history."""
    portfolio = Portfolio(spark, input_dir, settings)
    smes = add_smes_without_baskets(
        baskets_of(portfolio.lazy_ratings), portfolio.registry
    )
    modes = routing.assign_serving_modes(smes, settings.cold_start.min_confidence)
    return modes.select("sme_id", "n_products", "serving_mode", "confidence")


def routed_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write three new product offers per SME, using the recommender for its serving mode.

    SMEs that get no offers from that recommender fall back to the most popular products.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    all_smes = add_smes_without_baskets(
        baskets_of(portfolio.ratings), portfolio.registry
    )
    smes = materialise(
        routing.assign_serving_modes(all_smes, settings.cold_start.min_confidence)
    )
    history_offers, cold_start_offers = run_concurrently(
        lambda: materialise(_build_history_offers(portfolio, smes)),
        lambda: materialise(_build_cold_start_offers(portfolio, smes)),
    )
    personalised_offers = history_offers.unionByName(cold_start_offers)
    smes_without_offers = smes.join(personalised_offers, "sme_id", "left_anti")
    popularity_ranking = popularity.rank_by_popularity(portfolio.ratings)
    popular_products = popularity.recommend(
        smes_without_offers, popularity_ranking, N_OFFERS
    )
    fallback_offers = routing.format_offers(
        popular_products, routing.POPULARITY, score=None
    )
    return Store(spark, output_dir).write(
        "offers", personalised_offers.unionByName(fallback_offers)
    )


def _filter_by_serving_mode(smes: DataFrame, *modes: str) -> DataFrame:
    return smes.filter(col("serving_mode").isin(*modes))


def _build_history_offers(portfolio: Portfolio, smes: DataFrame) -> DataFrame:
    models = Recommenders(
        portfolio,
        portfolio.ratings,
        _filter_by_serving_mode(smes, routing.HYBRID, routing.CF),
    )
    applicants = models.applicants(_filter_by_serving_mode(smes, routing.HYBRID))
    cf_predictions = models.neighbour_predictions.join(
        _filter_by_serving_mode(smes, routing.CF), "sme_id", "left_semi"
    )
    hybrid_ranked = hybrid.recommend(
        applicants,
        portfolio.catalogue,
        portfolio.settings.hybrid,
        N_OFFERS,
        exclude_held=True,
    )
    return routing.format_offers(
        hybrid_ranked, routing.HYBRID, "final_score"
    ).unionByName(
        routing.format_offers(
            user_cf.explode_top_predictions(cf_predictions, N_OFFERS), routing.CF
        )
    )


def _build_cold_start_offers(portfolio: Portfolio, smes: DataFrame) -> DataFrame:
    cold_start_smes = _filter_by_serving_mode(smes, routing.COLD_START).select(
        "sme_id", "products"
    )
    profiles = portfolio.features.join(cold_start_smes, "sme_id", "left_semi")
    scores = portfolio.look_alikes.score_products(profiles, ["sme_id"], smes)
    candidates = scores.join(cold_start_smes, "sme_id").filter(is_new_product())
    return routing.format_offers(top_products(candidates, N_OFFERS), routing.COLD_START)
