"""Hybrid recommender combining user-based predictions, eligibility and default risk."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from offerloom.functions.arrays import Batch, to_numpy
from offerloom.functions.numeric import rating_to_unit
from offerloom.functions.text import format_fixed_point
from offerloom.operators.scoring import (
    merge_page_rankings,
    build_held_mask,
    rank_products_per_scorer,
    score_pages,
)
from offerloom.recommenders.eligibility import (
    APPLICANT_COLUMNS,
    compute_eligibility_matrices,
    compute_content_scores,
    get_product_requirements,
)
from offerloom.recommenders.user_cf import NEUTRAL_RATING, predictions_to_matrix
from offerloom.runtime import repartition_for_compute
from offerloom.settings import HybridSettings

UNREGISTERED_DEFAULT_PROBABILITY = 0.15

# Risk adjustment multiplier by product risk level. Unknown levels are treated as medium.
RISK_MULTIPLIERS = {"low": 1.0, "medium": 0.9, "high": 0.7}

SCORE_COLUMNS = (
    "cf_score",
    "content_score",
    "default_probability",
    "risk_adjustment",
    "final_score",
)


def build_applicants(
    baskets: DataFrame, predictions: DataFrame, risk_profiles: DataFrame
) -> DataFrame:
    """Return one row per basket with the SME attributes needed for scoring.

    ``predictions`` holds the user-based predictions, and ``risk_profiles`` is the SME view with its
    ``default_probability``.
    """
    cf_predictions = predictions.select("sme_id", col("predictions").alias("predicted"))
    applicants = (
        baskets.select("sme_id", "products")
        .join(cf_predictions, "sme_id", "left")
        .join(
            risk_profiles.select("sme_id", *APPLICANT_COLUMNS, "default_probability"),
            "sme_id",
            "left",
        )
        .fillna(UNREGISTERED_DEFAULT_PROBABILITY, "default_probability")
    )
    return repartition_for_compute(applicants, "sme_id")


def recommend(
    applicants: DataFrame,
    catalogue: DataFrame,
    weights: HybridSettings,
    n: int,
    exclude_held: bool = False,
) -> DataFrame:
    """Return each applicant's top ``n`` products by final score, with their ``SCORE_COLUMNS``.

    Each catalogue page is scored and truncated within the applicant's row, so only the top products
    are exploded into rows.
    """
    score_fn = partial(_compute_score_breakdown, weights, exclude_held)
    pages = score_pages(
        applicants, get_product_requirements(catalogue), score_fn, SCORE_COLUMNS, n
    )
    return merge_page_rankings(
        pages, n, lambda product: {name: product[name] for name in SCORE_COLUMNS}
    )


def compute_risk_effect(
    applicants: DataFrame, catalogue: DataFrame, weights: HybridSettings
) -> DataFrame:
    """Score and rank every product for every applicant, with and without the risk adjustment."""

    def compute_score(name: str, smes: Batch, page: pa.Table) -> np.ndarray:
        return _compute_score_breakdown(weights, False, smes, page)[name]

    scorers = {
        "raw": partial(compute_score, "raw_score"),
        "adjusted": partial(compute_score, "final_score"),
    }
    return rank_products_per_scorer(
        applicants.drop("products"), get_product_requirements(catalogue), scorers
    )


def explanation() -> Column:
    """Build an explanation that lists the three components of the hybrid score."""
    components = ("cf_score", "content_score", "risk_adjustment")
    return format_string(
        "Similar SMEs score this product %s, you meet %s of its terms, and its risk factor is %s.",
        *[format_fixed_point(col(name), 2) for name in components],
    )


def _compute_score_breakdown(
    weights: HybridSettings, exclude_held: bool, smes: Batch, page: pa.Table
) -> dict[str, np.ndarray]:
    """Compute ``SCORE_COLUMNS`` and the unadjusted ``raw_score`` per applicant and product."""
    cf_ratings = predictions_to_matrix(smes["predicted"], page)
    cf_scores = rating_to_unit(
        np.where(np.isnan(cf_ratings), NEUTRAL_RATING, cf_ratings)
    )
    content_scores = compute_content_scores(
        smes, compute_eligibility_matrices(smes, page)
    )
    raw_scores = weights.cf_weight * cf_scores + weights.content_weight * content_scores
    risk_levels = page["risk_level"].to_pylist()
    fallback_multiplier = RISK_MULTIPLIERS["medium"]
    default_probs = to_numpy(smes["default_probability"])[:, None]
    adjustments = (1 - default_probs) * [
        RISK_MULTIPLIERS.get(level, fallback_multiplier) for level in risk_levels
    ]
    scores = raw_scores + weights.risk_weight * adjustments
    if exclude_held:
        scores[build_held_mask(smes, page)] = np.nan
    components = np.broadcast_arrays(
        cf_scores, content_scores, default_probs, adjustments, scores
    )
    return dict(zip(SCORE_COLUMNS, components), raw_score=raw_scores)
