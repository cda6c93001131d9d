"""Jobs that recommend products to registered SMEs."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.baskets import baskets_of, add_smes_without_baskets
from offerloom.operators.catalogue import with_product_details
from offerloom.operators.features import sme_features
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders import eligibility, hybrid, item_cf, popularity, user_cf
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.store import Store

N_REPORTED_PRODUCTS = 3
N_CITED_PRODUCTS = 2


def popularity_recommendations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend to each SME the most popular products that it does not hold yet."""
    portfolio = Portfolio(spark, input_dir, settings)
    smes = add_smes_without_baskets(baskets_of(portfolio.ratings), portfolio.registry)
    popularity_ranking = popularity.rank_by_popularity(portfolio.ratings)
    return popularity.recommend(smes, popularity_ranking, settings.lists.n_recommended)


def user_cf_recommendations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend new products to each SME using user-based collaborative filtering."""
    models = Recommenders(Portfolio(spark, input_dir, settings))
    ranked = models.by_neighbours(settings.lists.n_recommended)
    return ranked.select("sme_id", "rank", "product_id", "score", "n_similar")


def user_cf_explanations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each user-based recommendation by how similar SMEs rated the product."""
    models = Recommenders(Portfolio(spark, input_dir, settings))
    ranked = models.by_neighbours(settings.lists.n_recommended)
    return ranked.select(
        *PAIR_KEYS,
        user_cf.sector_phrase().alias("sector"),
        "n_similar",
        "avg_rating",
        user_cf.explanation().alias("explanation"),
    )


def item_cf_recommendations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend new products to each SME using item-based collaborative filtering."""
    models = Recommenders(Portfolio(spark, input_dir, settings))
    return models.by_items(settings.lists.n_recommended)


def item_cf_drivers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain each item-based recommendation by the two most similar products the SME holds."""
    models = Recommenders(Portfolio(spark, input_dir, settings))
    ranked = models.by_items(settings.lists.n_recommended)
    return item_cf.explain(
        ranked, models.baskets, models.similarities, N_CITED_PRODUCTS
    )


def product_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check every SME against the eligibility requirements of every product."""
    portfolio = Portfolio(spark, input_dir)
    sme_view = sme_features(portfolio.registry, portfolio.bureau)
    matches = eligibility.match_products(
        sme_view, eligibility.get_product_requirements(portfolio.catalogue)
    )
    return matches.select(*PAIR_KEYS, *eligibility.CHECK_COLUMNS, "content_score")


def hybrid_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each SME's top products, ranked by user-based CF, eligibility and default risk."""
    models = Recommenders(Portfolio(spark, input_dir, settings))
    ranked = models.by_hybrid(settings.lists.n_recommended)
    explained = ranked.withColumn("explanation", hybrid.explanation())
    return (
        Store(spark, output_dir)
        .write("hybrid_recommendations", explained)
        .drop("explanation")
    )


def hybrid_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export a detailed CSV report of the top three hybrid recommendations per registered SME."""
    portfolio = Portfolio(spark, input_dir, settings)
    ranked = Recommenders(portfolio).by_hybrid(N_REPORTED_PRODUCTS)
    enriched = with_product_details(ranked, portfolio.catalogue)
    profile_columns = ["sector", "country", "annual_revenue_usd"]
    score_columns = ["final_score", "cf_score", "content_score", "risk_adjustment"]
    report = enriched.join(portfolio.features, "sme_id").select(
        "sme_id", "rank", *profile_columns, "product_id", "product_name", *score_columns
    )
    return Store(spark, output_dir).export("hybrid_report", report, "csv")


def risk_adjustment_effect(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how the risk adjustment changes each SME-product pair's hybrid score and rank."""
    portfolio = Portfolio(spark, input_dir, settings)
    applicants = Recommenders(portfolio).applicants()
    return hybrid.compute_risk_effect(applicants, portfolio.catalogue, settings.hybrid)


def three_signal_blend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank new products per SME by collaborative, latent-factor and content signals.

    Products that do not match the SME's credit score, revenue or sector are down-weighted.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    return Recommenders(portfolio, portfolio.ratings).by_blend(
        settings.lists.n_recommended
    )
