"""Tests for ranking the full catalogue with and without the risk term."""

from offerloom.operators import scoring
from offerloom.recommenders.hybrid import compute_risk_effect
from offerloom.runtime import create_small_df
from offerloom.settings import HybridSettings
from tests.support import assert_rows_equal

APPLICANT_SCHEMA = """
    sme_id string, products array<bigint>, predicted map<bigint, double>, annual_revenue_usd double,
    has_bank_account_yn int, collateral_type string, country string, default_probability double"""
PRODUCT_SCHEMA = """
    product_id bigint, category string, risk_level string, min_revenue_usd double,
    requires_bank_account boolean, requires_collateral boolean, available_countries string"""


def test_single_page_ranking_avoids_sort_and_matches_multi_page_ranking(
    spark, monkeypatch, capsys
):
    applicants = create_small_df(
        spark, [("a", [2], {3: 3.4}, 9.0, 1, "land", "Kenya", 0.0)], APPLICANT_SCHEMA
    )
    risk_levels = {3: "high", 2: "low", 1: "low"}
    products = [
        (product_id, "loan", level, None, False, False, "all")
        for product_id, level in risk_levels.items()
    ]
    catalogue = create_small_df(spark, products, PRODUCT_SCHEMA)
    weights = HybridSettings(cf_weight=0.5, content_weight=0.25, risk_weight=0.25)
    expected = [
        ("a", 1, 0.5, 2, 0.75, 1),
        ("a", 2, 0.5, 3, 0.75, 2),
        ("a", 3, 0.55, 1, 0.725, 3),
    ]
    ranked = compute_risk_effect(applicants, catalogue, weights)
    ranked.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(ranked, expected)
    monkeypatch.setattr(scoring, "PAGE_PRODUCTS", 1)
    assert_rows_equal(compute_risk_effect(applicants, catalogue, weights), expected)
