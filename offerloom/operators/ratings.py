"""Derive one rating per SME and product from CRM events and explicit feedback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from offerloom.functions.numeric import MAX_RATING, MIN_RATING, clip_rating, lookup
from offerloom.operators.ranking import first_row_per_key
from offerloom.runtime import materialise
from offerloom.sources.schemas import LOG
from offerloom.sources.validation import require_columns

PAIR_KEYS = ["sme_id", "product_id"]

# Event types that count as adoption, and the default rating when there is no satisfaction score.
IMPLICIT_RATINGS = {"completed": 5.0, "approved": 4.0, "active": 3.5, "defaulted": 2.0}

MIN_RELEVANT_RATING = 3.0
WITHDRAWN_RATING = 0.0
FEEDBACK_ORDER = ("rated_at", "feedback_id")


def get_adoption_events(log: DataFrame) -> DataFrame:
    """Return the adoption events with non-null SME and product ids, adding a ``rating`` column."""
    require_columns(log, [*PAIR_KEYS, "interaction_type", "satisfaction_score"], LOG)
    event_type = col("interaction_type")
    raw_rating = coalesce("satisfaction_score", lookup(event_type, IMPLICIT_RATINGS))
    has_keys = isnotnull("sme_id") & isnotnull("product_id")
    adoptions_df = log.filter(event_type.isin(*IMPLICIT_RATINGS) & has_keys)
    return adoptions_df.withColumn("rating", clip_rating(raw_rating))


def get_adoption_dates(log: DataFrame) -> DataFrame:
    """Return the SME, product and ``day`` of every adoption event with a non-null date."""
    dated_df = get_adoption_events(log).filter(isnotnull("interaction_date"))
    return dated_df.select(*PAIR_KEYS, col("interaction_date").alias("day"))


def best_ratings(log: DataFrame) -> DataFrame:
    """Return the highest rating for each SME and product."""
    return (
        get_adoption_events(log).groupBy(PAIR_KEYS).agg(F.max("rating").alias("rating"))
    )


def get_dated_ratings(log: DataFrame) -> DataFrame:
    """Return each pair's highest rating and ``last_date``, the date of its latest adoption event."""
    return (
        get_adoption_events(log)
        .groupBy(PAIR_KEYS)
        .agg(
            F.max("rating").alias("rating"),
            F.max("interaction_date").alias("last_date"),
        )
    )


def get_latest_outcomes(log: DataFrame) -> DataFrame:
    """Return each pair's latest adoption event and highest rating; null dates count as oldest."""
    event = struct("interaction_date", "interaction_id", "interaction_type", "rating")
    return (
        get_adoption_events(log)
        .groupBy(PAIR_KEYS)
        .agg(F.max(event).alias("latest"), F.max("rating").alias("best_rating"))
        .select(
            *PAIR_KEYS,
            col("latest.interaction_type").alias("latest_type"),
            col("latest.interaction_date").alias("latest_date"),
            col("latest.rating").alias("latest_rating"),
            "best_rating",
        )
    )


def latest_ratings(log: DataFrame) -> DataFrame:
    """Return the rating of the latest adoption event for each SME and product."""
    return get_latest_outcomes(log).select(
        *PAIR_KEYS, col("latest_rating").alias("rating")
    )


def filter_relevant_ratings(ratings_df: DataFrame) -> DataFrame:
    """Keep the ratings at or above the relevance threshold."""
    return ratings_df.filter(col("rating") >= MIN_RELEVANT_RATING)


def count_ratings(ratings_df: DataFrame) -> DataFrame:
    """Return one row with the number of ratings, distinct SMEs and distinct products."""
    return ratings_df.agg(
        count("*").alias("n_ratings"),
        count_distinct("sme_id").alias("n_smes"),
        count_distinct("product_id").alias("n_products"),
    )


def _is_valid_feedback() -> Column:
    rating = col("rating")
    return rating.isNotNull() & (
        (rating == WITHDRAWN_RATING) | rating.between(MIN_RATING, MAX_RATING)
    )


def invalid_feedback(feedback_df: DataFrame) -> DataFrame:
    """Return the deduplicated feedback that is neither an in-range rating nor a withdrawal."""
    return feedback_df.filter(~_is_valid_feedback()).distinct()


def get_valid_feedback(feedback_df: DataFrame) -> DataFrame:
    """Return the feedback that is an in-range rating or a withdrawal."""
    return feedback_df.filter(_is_valid_feedback())


def get_latest_feedback(feedback_df: DataFrame) -> DataFrame:
    """Return the latest valid feedback for each SME and product; a rating of 0 is a withdrawal."""
    newest_first = [desc(name) for name in FEEDBACK_ORDER]
    latest_df = first_row_per_key(
        get_valid_feedback(feedback_df), PAIR_KEYS, newest_first
    )
    return latest_df.select(*PAIR_KEYS, "rating", *FEEDBACK_ORDER)


def apply_feedback(ratings_df: DataFrame, latest_feedback_df: DataFrame) -> DataFrame:
    """Upsert the latest feedback into the ratings, add each row's ``origin`` and drop withdrawals."""
    updates_df = latest_feedback_df.select(*PAIR_KEYS, col("rating").alias("given"))
    origin = when(isnull("given"), "log").when(isnull("rating"), "added")
    origin = origin.otherwise("replaced")
    rating = coalesce("given", "rating").alias("rating")
    merged_df = ratings_df.join(updates_df, PAIR_KEYS, "full").select(
        *PAIR_KEYS, rating, origin.alias("origin")
    )
    return merged_df.filter(col("rating") != WITHDRAWN_RATING)


def split_by_feedback(
    ratings_df: DataFrame, feedback_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the ratings into pairs with feedback and pairs without, which it can never override."""
    feedback_keys_df = feedback_df.select(
        *PAIR_KEYS, lit(True).alias("is_named")
    ).distinct()
    flagged_df = materialise(ratings_df.join(feedback_keys_df, PAIR_KEYS, "left"))
    matched_df = flagged_df.filter("is_named")
    unmatched_df = flagged_df.filter("is_named IS NULL")
    return matched_df.drop("is_named"), unmatched_df.drop("is_named")


def get_cold_start_ratings(feedback_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Return the latest feedback, excluding withdrawals, of SMEs absent from ``ratings_df``."""
    active_feedback_df = get_latest_feedback(feedback_df).filter(
        col("rating") != WITHDRAWN_RATING
    )
    return active_feedback_df.join(ratings_df, "sme_id", "left_anti")
