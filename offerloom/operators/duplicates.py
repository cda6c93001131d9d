"""Duplicate detection for events and business registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, struct

from offerloom.functions.hashing import fingerprint
from offerloom.operators.joins import salted_join
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.runtime import materialise
from offerloom.sources.schemas import EVENT_COLUMNS

BUSINESS_KEY_COLUMNS = ("business_name", "phone_number", "country", "region", "sector")


def event_fingerprint() -> Column:
    """Return ``event``, a hash of the event columns used as the deduplication key."""
    return fingerprint(*EVENT_COLUMNS).alias("event")


def find_duplicate_events(log: DataFrame) -> DataFrame:
    """Return all but the first record of each event, with the first one's id as ``original_id``."""
    keyed_events = materialise(
        log.select(event_fingerprint(), "interaction_id", *PAIR_KEYS)
    )
    duplicate_groups = (
        keyed_events.groupBy("event")
        .agg(
            F.min("interaction_id").alias("original_id"), count("*").alias("n_bookings")
        )
        .filter(col("n_bookings") > 1)
    )
    return (
        salted_join(keyed_events, duplicate_groups, ["event"], salt_by="interaction_id")
        .filter(col("interaction_id") != col("original_id"))
        .select("interaction_id", "original_id", *PAIR_KEYS, "n_bookings")
    )


def find_duplicate_registrations(profiles: DataFrame) -> DataFrame:
    """Map each id of a business registered more than once to its canonical (lowest) id."""
    identifiable = profiles.filter(
        (col("business_name") != "") & (col("phone_number") != "")
    )
    registrations = materialise(
        identifiable.select(
            fingerprint(*BUSINESS_KEY_COLUMNS).alias("business"),
            "sme_id",
            "registration_date",
        )
    )
    canonical = F.min(struct("sme_id", "registration_date"))
    duplicate_groups = (
        registrations.groupBy("business")
        .agg(canonical.alias("canonical"), count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    return salted_join(
        registrations, duplicate_groups, ["business"], salt_by="sme_id"
    ).select(
        "sme_id",
        col("canonical.sme_id").alias("canonical_sme_id"),
        "n_ids",
        datediff("registration_date", "canonical.registration_date").alias(
            "days_after"
        ),
    )


def merge_ratings_by_business(
    ratings: DataFrame, duplicate_registrations: DataFrame
) -> DataFrame:
    """Return the maximum rating per business and product, across all of the business's ids."""
    return (
        ratings.join(duplicate_registrations, "sme_id", "left")
        .groupBy(
            coalesce("canonical_sme_id", "sme_id").alias("canonical_sme_id"),
            "product_id",
        )
        .agg(F.max("rating").alias("rating"), count("*").alias("n_ids"))
    )
