"""Cold-start jobs that recommend products to businesses with no interaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators.encoding import onboarding_answers, fill_defaults
from offerloom.operators.ranking import top_products
from offerloom.plans.portfolio import Portfolio
from offerloom.recommenders.cold_start import (
    ANSWER_WEIGHTS,
    LookAlikes,
    run_question_ablation,
)
from offerloom.runtime import run_concurrently
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import REQUESTS

N_WEIGHTED_RECOMMENDATIONS = 3

# The approximate search prunes cells beyond this fraction of the exact search radius.
APPROXIMATE_RADIUS_SHARE = 0.5


def cold_start_recommendations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend products for each onboarding request, based on the most similar SME profiles."""
    portfolio = Portfolio(spark, input_dir, settings)
    look_alikes, baskets = run_concurrently(
        lambda: portfolio.look_alikes, lambda: portfolio.baskets
    )
    scores = look_alikes.score_requests(
        onboarding_answers(portfolio.table(REQUESTS)), baskets
    )
    return top_products(scores, settings.lists.n_recommended, ["request_id"]).select(
        "request_id", "rank", "product_id", "score", "confidence", "n_similar"
    )


def weighted_cold_start(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend the top three products for each onboarding request, using six weighted answers.

    Products below ``cold_start.min_confidence`` are excluded.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    options = settings.cold_start
    k = options.n_weighted_neighbours
    look_alikes, baskets = run_concurrently(
        lambda: LookAlikes.fit(
            portfolio.encoder, portfolio.features, k, ANSWER_WEIGHTS
        ),
        lambda: portfolio.baskets,
    )
    scores = look_alikes.score_requests(
        onboarding_answers(portfolio.table(REQUESTS)), baskets
    )
    confident_scores = scores.filter(col("confidence") >= options.min_confidence)
    return top_products(
        confident_scores, N_WEIGHTED_RECOMMENDATIONS, ["request_id"]
    ).select("request_id", "rank", "product_id", "score", "confidence")


def cold_start_ablation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the importance of each onboarding question by omitting its answer."""
    portfolio = Portfolio(spark, input_dir, settings)
    look_alikes, baskets = run_concurrently(
        lambda: portfolio.look_alikes, lambda: portfolio.baskets
    )
    answers = onboarding_answers(portfolio.table(REQUESTS))
    return run_question_ablation(
        look_alikes, answers, baskets, settings.cold_start.min_confidence
    )


def approx_cold_start_neighbours(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find approximate nearest-neighbour SMEs for each request, searching only nearby cells."""
    portfolio = Portfolio(spark, input_dir, settings)
    profiles = fill_defaults(onboarding_answers(portfolio.table(REQUESTS)))
    return portfolio.look_alikes.nearest(
        profiles, ["request_id"], APPROXIMATE_RADIUS_SHARE
    ).select("request_id", "rank", col("neighbour_id").alias("sme_id"), "similarity")
