"""Weighted blend of collaborative filtering, latent-factor and content scores.

The blended score is multiplied by a penalty factor for each suitability check that fails.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    lit,
    lower,
    map_from_entries,
    size,
    transform,
    trim,
    try_element_at,
    when,
)

from offerloom.functions.arrays import Batch, to_numpy
from offerloom.functions.numeric import rating_to_unit
from offerloom.models.rating_model import RatingModel
from offerloom.operators.features import credit_score
from offerloom.operators.scoring import (
    Scorer,
    merge_page_rankings,
    build_held_mask,
    score_pages,
)
from offerloom.recommenders import eligibility
from offerloom.recommenders.user_cf import NEUTRAL_RATING, predictions_to_matrix
from offerloom.runtime import repartition_for_compute
from offerloom.settings import BlendSettings

SCORE_COLUMNS = (
    "cf_score",
    "factor_score",
    "content_score",
    "suitability",
    "final_score",
)


def build_suitability_terms(catalogue: DataFrame, criteria: DataFrame) -> DataFrame:
    """Join product requirements with the policy's ``min_credit_score`` and ``suited_sectors``.

    A null in either column means no restriction. Sectors are trimmed and lowercased for matching.
    """
    sectors = array_compact(transform("suited_sectors", _normalise_sector))
    suited_sectors = when(size(sectors) > 0, sectors).alias("suited_sectors")
    policy = criteria.select("product_id", "min_credit_score", suited_sectors)
    return eligibility.get_product_requirements(catalogue).join(
        policy, "product_id", "left"
    )


def generate_candidates(
    baskets: DataFrame,
    features: DataFrame,
    terms: DataFrame,
    user_cf_predictions: DataFrame,
    item_scoring: tuple[DataFrame, Scorer],
    factor_model: RatingModel,
    settings: BlendSettings,
    n: int,
) -> DataFrame:
    """Return one row per basket and ``page`` of new products, with the SME's profile.

    All products are scored, and each page keeps the SME's top ``n``. Each entry has its terms from
    ``build_suitability_terms``, plus ``by_items``, ``by_factors`` and ``final_score``. The
    ``by_neighbours`` column maps these products to their user-based predictions.
    """
    related_products, item_scorer = item_scoring
    sme_parameters, products, factor_scorer = factor_model.scoring(
        terms.select("product_id")
    )
    products = products.join(terms, "product_id").join(
        related_products, "product_id", "left"
    )
    products = products.withColumns(
        {name: coalesce(name, array()) for name in ("products", "weights")}
    )
    credit = credit_score().alias("credit")
    profiles = features.select(
        "sme_id", "sector", *eligibility.APPLICANT_COLUMNS, credit
    )
    predictions = user_cf_predictions.select(
        "sme_id", col("predictions").alias("by_neighbours")
    )
    smes = (
        baskets.join(sme_parameters, "sme_id")
        .join(profiles, "sme_id", "left")
        .join(predictions, "sme_id", "left")
        .withColumn("sector_name", _normalise_sector(col("sector")))
    )
    score_fn = partial(_compute_signals, settings, item_scorer, factor_scorer)
    smes = repartition_for_compute(smes, "sme_id")
    signal_columns = ("by_peers", "by_items", "by_factors", "final_score")
    output_terms = terms.drop("category", "risk_level")
    pages = score_pages(
        smes,
        products,
        score_fn,
        signal_columns,
        n,
        profiles.columns,
        output_terms.columns,
    )
    prediction_entries = array_distinct(arrays_zip("page.product_id", "page.by_peers"))
    return pages.withColumn("by_neighbours", map_from_entries(prediction_entries))


def recommend(candidates: DataFrame, settings: BlendSettings, n: int) -> DataFrame:
    """Return each SME's top ``n`` candidates with their ``SCORE_COLUMNS``.

    Each page is scored and truncated within the SME's row, so only the top products are exploded
    into rows. The collaborative filtering score averages the available user-based and item-based
    predictions. Three flags indicate which suitability checks failed.
    """
    return merge_page_rankings(
        candidates,
        n,
        lambda product: _build_score_columns(product, settings)
        | _build_mismatch_flags(product),
    )


def _build_score_columns(product: Column, settings: BlendSettings) -> dict[str, Column]:
    """Build the ``SCORE_COLUMNS`` expressions for a product and the current row's SME."""
    user_cf_rating = try_element_at("by_neighbours", product["product_id"])
    item_cf_rating = product["by_items"]
    cf_score = rating_to_unit(
        coalesce(
            (user_cf_rating + item_cf_rating) / 2,
            user_cf_rating,
            item_cf_rating,
            lit(NEUTRAL_RATING),
        )
    )
    factor_score = rating_to_unit(product["by_factors"])
    content_score = eligibility.content_score(product)
    mismatches = _build_mismatch_flags(product)
    suitability = (
        _penalty_factor(mismatches["low_credit"], settings.low_credit_factor)
        * _penalty_factor(mismatches["low_revenue"], settings.low_revenue_factor)
        * _penalty_factor(mismatches["off_sector"], settings.off_sector_factor)
    )
    blended_score = (
        settings.cf_weight * cf_score
        + settings.factor_weight * factor_score
        + settings.content_weight * content_score
    )
    components = (
        cf_score,
        factor_score,
        content_score,
        suitability,
        blended_score * suitability,
    )
    return dict(zip(SCORE_COLUMNS, components))


def _compute_signals(
    settings: BlendSettings,
    item_scorer: Scorer,
    factor_scorer: Scorer,
    smes: Batch,
    page: pa.Table,
) -> dict[str, np.ndarray]:
    """Compute predicted ratings and the NumPy equivalent of ``final_score`` (NaN if held)."""
    item_cf_ratings = item_scorer(smes, page)
    factor_ratings = factor_scorer(smes, page)
    user_cf_ratings = predictions_to_matrix(smes["by_neighbours"], page)
    cf_ratings = (
        np.fmin(user_cf_ratings, item_cf_ratings)
        + np.fmax(user_cf_ratings, item_cf_ratings)
    ) / 2
    checks = eligibility.compute_eligibility_matrices(smes, page)
    scores = (
        settings.cf_weight
        * rating_to_unit(np.where(np.isnan(cf_ratings), NEUTRAL_RATING, cf_ratings))
        + settings.factor_weight * rating_to_unit(factor_ratings)
        + settings.content_weight * eligibility.compute_content_scores(smes, checks)
    )
    low_credit = to_numpy(smes["credit"])[:, None] < to_numpy(page["min_credit_score"])
    sectors = smes["sector_name"]
    suited_sectors = page["suited_sectors"]
    off_sector = to_numpy(sectors.is_valid())[:, None] & to_numpy(
        suited_sectors.is_valid()
    )
    off_sector &= ~eligibility.build_membership_mask(sectors, suited_sectors)
    scores *= (
        np.where(low_credit, settings.low_credit_factor, 1.0)
        * np.where(checks["revenue_ok"], 1.0, settings.low_revenue_factor)
        * np.where(off_sector, settings.off_sector_factor, 1.0)
    )
    scores[build_held_mask(smes, page)] = np.nan
    signals = {
        "by_peers": user_cf_ratings,
        "by_items": item_cf_ratings,
        "by_factors": factor_ratings,
    }
    return signals | {"final_score": scores}


def _build_mismatch_flags(product: Column) -> dict[str, Column]:
    mismatches = {
        "low_credit": col("credit") < product["min_credit_score"],
        "low_revenue": ~eligibility.build_eligibility_checks(product)["revenue_ok"],
        "off_sector": ~array_contains(
            product["suited_sectors"], _normalise_sector(col("sector"))
        ),
    }
    return {name: condition.eqNullSafe(True) for name, condition in mismatches.items()}


def _normalise_sector(sector: Column) -> Column:
    return lower(trim(sector))


def _penalty_factor(is_mismatch: Column, factor: float) -> Column:
    return when(is_mismatch, factor).otherwise(1.0)
