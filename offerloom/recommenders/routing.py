"""Route each SME to a recommender based on the number of products it holds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, least, lit, when

COLD_START = "cold_start"
HYBRID = "hybrid"
CF = "cf"
POPULARITY = "popularity"

# Serving mode transitions, as (minimum product count, previous mode, next mode).
MODE_TRANSITIONS = ((2, COLD_START, HYBRID), (5, HYBRID, CF))

CONFIDENCE_PER_PRODUCT = 0.15


def assign_serving_modes(smes: DataFrame, min_confidence: float) -> DataFrame:
    """Add ``n_products``, ``serving_mode`` and ``confidence`` based on each SME's ``products``."""
    n_products = coalesce(array_size("products"), lit(0))
    mode = lit(COLD_START)
    for threshold, _, next_mode in MODE_TRANSITIONS:
        mode = when(n_products >= threshold, next_mode).otherwise(mode)
    confidence = least(lit(1.0), min_confidence + CONFIDENCE_PER_PRODUCT * n_products)
    return smes.withColumns(
        {"n_products": n_products, "serving_mode": mode, "confidence": confidence}
    )


def format_offers(
    ranked: DataFrame, served_by: str, score: str | None = "score"
) -> DataFrame:
    """Convert a recommender's ranked products to the published offers schema."""
    offer_columns = {
        "served_by": lit(served_by),
        "score": col(score) if score else lit(None),
    }
    return ranked.withColumns(offer_columns).select(
        "sme_id", "rank", "served_by", "product_id", "score"
    )
