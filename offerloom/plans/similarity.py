"""Jobs that find similar SMEs and similar products."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.baskets import baskets_of
from offerloom.operators.ratings import get_cold_start_ratings
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders import item_cf, user_cf
from offerloom.runtime import run_concurrently
from offerloom.search.by_ratings import (
    find_neighbours_by_ratings,
    with_rating_vector_key,
)
from offerloom.search.matching import explode_neighbour_lists
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import FEEDBACK
from offerloom.sources.store import Store

N_PEERS = 5


def similar_smes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each SME's nearest neighbours by rating similarity, with a same-sector bonus.

    Files are sorted by ``sme_id`` so that a lookup reads only one row group per file.
    """
    models = Recommenders(Portfolio(spark, input_dir, settings))
    neighbour_lists = models.neighbour_lists(settings.lists.n_similar_smes)
    sorted_neighbours = explode_neighbour_lists(
        neighbour_lists.sortWithinPartitions("sme_id")
    )
    return Store(spark, output_dir).write("similar_smes", sorted_neighbours)


def approx_similar_smes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find approximate nearest neighbours per SME, for portfolios too large for exact search."""
    portfolio = Portfolio(
        spark, input_dir, settings.updated(user_cf={"approximate": True})
    )
    return Recommenders(portfolio).neighbours(settings.lists.n_similar_smes)


def neighbour_profiles(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the profiles of each SME's five nearest neighbours, for review by loan officers."""
    portfolio = Portfolio(spark, input_dir, settings)
    neighbours = Recommenders(portfolio).kept_neighbours(N_PEERS)
    return user_cf.with_neighbour_profiles(neighbours, portfolio.profiles)


def fold_in_similar_smes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find existing SMEs similar to each cold-start SME by explicit ratings, without refitting."""
    portfolio = Portfolio(spark, input_dir, settings)
    cold_start_ratings = get_cold_start_ratings(
        portfolio.table(FEEDBACK), portfolio.ratings
    )
    cold_start_baskets, existing_baskets = run_concurrently(
        lambda: with_rating_vector_key(baskets_of(cold_start_ratings)),
        lambda: with_rating_vector_key(baskets_of(portfolio.ratings)),
    )
    return find_neighbours_by_ratings(cold_start_baskets, existing_baskets, N_PEERS)


def item_similarity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the full product similarity matrix from ratings centred on each SME's mean."""
    portfolio = Portfolio(spark, input_dir, settings)
    similarities = item_cf.compute_product_similarities(baskets_of(portfolio.ratings))
    return item_cf.build_similarity_matrix(similarities, portfolio.products)


def product_associations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each product's most similar products and how often they are adopted with it."""
    portfolio = Portfolio(spark, input_dir, settings)
    similarities = item_cf.compute_product_similarities(baskets_of(portfolio.ratings))
    return item_cf.find_product_associations(
        similarities, portfolio.products, settings.lists.n_associations
    )
