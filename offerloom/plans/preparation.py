"""Jobs that turn the raw tables into features, ratings, matrices and splits."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from offerloom.functions.numeric import MAX_RATING, MIN_RATING, null_to_zero
from offerloom.operators import encoding, features, matrix, ratings, splits
from offerloom.operators.baskets import baskets_of
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import materialise, run_concurrently
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.csv_exports import REQUIRED_COLUMNS
from offerloom.sources.schemas import LOG, REGISTRY, REQUESTS
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table
from offerloom.sources.validation import require_range, validate

logger = logging.getLogger(__name__)

ONE_HOT_ATTRIBUTES = ("country", "sector", "owner_sex")


def build_sme_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SME view: one registry row per business, with its bureau record and four flags."""
    portfolio = Portfolio(spark, input_dir)
    sme_view = features.sme_features(portfolio.registry, portfolio.bureau)
    return (
        Store(spark, output_dir)
        .write("sme_view", sme_view)
        .select(features.MODEL_COLUMNS)
    )


def build_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ratings table used by every recommender, with one row per SME and product."""
    derived_ratings = Portfolio(spark, input_dir, settings).lazy_ratings
    stored_ratings = Store(spark, output_dir).write("ratings", derived_ratings)
    logger.info(
        "Built the ratings: %s", ratings.count_ratings(stored_ratings).first().asDict()
    )
    return stored_ratings


def build_user_item_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ratings as an SME-by-product matrix with zeros for products not adopted."""
    portfolio = Portfolio(spark, input_dir, settings)
    baskets = materialise(baskets_of(portfolio.ratings))
    products = materialise(portfolio.products)
    stored_matrix = matrix.StoredMatrix(Store(spark, output_dir), "user_item_matrix")
    stored_matrix.replace(baskets, products)
    logger.info("Built the matrix: %s", stored_matrix.shape().first().asDict())
    return matrix.build_matrix_rows(baskets, products)


def prepare_model_inputs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the raw tables, write the seven modelling artefacts and summarise the output."""
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    run_concurrently(
        *[
            partial(validate, portfolio.table(name), required_columns, name)
            for name, required_columns in REQUIRED_COLUMNS.items()
        ]
    )
    encoder, split, products, _ = run_concurrently(
        lambda: portfolio.encoder,
        lambda: portfolio.split,
        lambda: materialise(portfolio.products),
        lambda: require_range(portfolio.ratings, "rating", MIN_RATING, MAX_RATING),
    )
    sme_view = features.sme_features(portfolio.registry, portfolio.bureau)
    train = splits.side(split, splits.TRAIN)
    artefacts = {
        "sme_features": sme_view.withColumn("credit_score", features.credit_score()),
        "sme_features_scaled": _build_feature_vectors(portfolio),
        "user_item_matrix": portfolio.ratings,
        "train_ratings": train,
        "test_ratings": splits.side(split, splits.TEST),
        "train_matrix": train,
        "item_features": portfolio.catalogue,
    }

    def write_artefact(name: str, artefact: DataFrame) -> None:
        if name.endswith("_matrix"):
            matrix.StoredMatrix(store, name).replace(
                materialise(baskets_of(artefact)), products
            )
        else:
            store.write(name, artefact)

    run_concurrently(
        *[
            partial(write_artefact, name, artefact)
            for name, artefact in artefacts.items()
        ],
        partial(store.write, "split_counts", splits.count_split_by_product(split)),
        partial(encoder.save, store),
    )
    return reduce(
        DataFrame.unionByName, [_describe_artefact(name, store) for name in artefacts]
    )


def _describe_artefact(name: str, store: Store) -> DataFrame:
    if name.endswith("_matrix"):
        stats = (
            matrix.StoredMatrix(store, name).shape().withColumn("n_rows", col("n_smes"))
        )
    else:
        artefact = store.read(name)
        aggs_by_column = {
            "sme_id": count_distinct("sme_id").alias("n_smes"),
            "product_id": count_distinct("product_id").alias("n_products"),
            "rating": null_to_zero(F.sum("rating")).alias("rating_sum"),
        }
        aggs = [
            agg for column, agg in aggs_by_column.items() if column in artefact.columns
        ]
        stats = artefact.agg(count("*").alias("n_rows"), *aggs)
    schema = "artefact string, n_rows bigint, n_smes bigint, n_products bigint, rating_sum double"
    return stats.withColumn("artefact", lit(name)).to(StructType.fromDDL(schema))


def derived_credit_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every SME from 0 to 850 by revenue, business age, loan history and bank access."""
    portfolio = Portfolio(spark, input_dir)
    sme_view = features.sme_features(portfolio.registry, portfolio.bureau)
    return sme_view.select("sme_id", features.credit_score().alias("credit_score"))


def encode_sme_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the category encodings and scaling bounds, and return SME feature vectors."""
    portfolio = Portfolio(spark, input_dir)
    portfolio.encoder.save(Store(spark, output_dir))
    return _build_feature_vectors(portfolio)


def _build_feature_vectors(portfolio: Portfolio) -> DataFrame:
    vectors = portfolio.encoder.model_vectors(portfolio.features)
    return vectors.select("sme_id", *encoding.ENCODED_COLUMNS, "features")


def encode_new_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing onboarding answers with defaults and apply the encoder of registered SMEs."""
    portfolio = Portfolio(spark, input_dir)
    profiles = encoding.fill_defaults(
        encoding.onboarding_answers(portfolio.table(REQUESTS))
    )
    return portfolio.encoder.profile_vectors(profiles).select("request_id", "features")


def one_hot_sme_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode country, sector and owner sex."""
    return encoding.one_hot_encode(
        Portfolio(spark, input_dir).profiles, ONE_HOT_ATTRIBUTES
    )


def revenue_in_usd(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert local-currency revenue to USD and use it to fill missing USD revenue."""
    return features.convert_revenue_to_usd(read_table(spark, input_dir, REGISTRY))


def latest_outcome_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rate each SME-product pair by its latest outcome, exposing defaults the max rating hides."""
    return ratings.get_latest_outcomes(read_table(spark, input_dir, LOG))


def stratified_split(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the reproducible train/test split, stratified by product, used by all evaluations."""
    all_ratings = Portfolio(spark, input_dir, settings).ratings
    return splits.stratified_split(all_ratings, settings.evaluation.test_share)


def split_balance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each product's train and test ratings in the stratified split."""
    return splits.count_split_by_product(stratified_split(spark, input_dir, settings))


def per_sme_holdout(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out a random fraction of each SME's ratings, keeping every SME in the training set."""
    all_ratings = Portfolio(spark, input_dir, settings).lazy_ratings
    eval_settings = settings.evaluation
    return splits.random_holdout(
        all_ratings, eval_settings.test_share, eval_settings.seed
    )


def latest_adoption_holdout(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out each SME's most recently adopted products to avoid temporal leakage."""
    dated_ratings = ratings.get_dated_ratings(read_table(spark, input_dir, LOG))
    return splits.latest_holdout(dated_ratings, settings.evaluation.test_share)
