"""Tests that jobs apply settings overrides."""

import json

import pytest

from offerloom.plans import assessment, preparation, recommendation
from offerloom.settings import DEFAULTS
from offerloom.sources.schemas import LOG
from offerloom.sources.store import Store
from tests.support import assert_rows_equal, make_event, run_reference_sql, write_table


def test_use_latest_derives_rating_from_latest_event(spark, tmp_path):
    write_table(
        tmp_path,
        LOG,
        [make_event(1, "a", 1, "approved"), make_event(2, "a", 1, "defaulted")],
    )
    settings = DEFAULTS.updated(ratings={"use_latest": True})
    assert_rows_equal(preparation.build_ratings(spark, str(tmp_path)), [("a", 1, 4.0)])
    assert_rows_equal(
        preparation.build_ratings(spark, str(tmp_path), settings=settings),
        [("a", 1, 2.0)],
    )


def test_hybrid_recommendations_respect_n_recommended_and_exclude_held(
    spark, odd_data, tmp_path
):
    settings = DEFAULTS.updated(lists={"n_recommended": 2, "exclude_held": True})
    recommendation.hybrid_recommendations(spark, odd_data, str(tmp_path), settings)
    offers = Store(spark, tmp_path).read("hybrid_recommendations").collect()
    held_pairs = {
        (sme, product)
        for sme, product, _ in run_reference_sql("build_ratings", odd_data)[1]
    }
    assert {offer.rank for offer in offers} == {1, 2}
    assert held_pairs.isdisjoint((offer.sme_id, offer.product_id) for offer in offers)
    assert all(
        f"meet {offer.content_score:.2f} of" in offer.explanation for offer in offers
    )


def test_impact_summary_uses_business_settings(spark, odd_data, tmp_path):
    settings = DEFAULTS.updated(business={"conversion_rate": 0.5, "fee_rate": 1})
    assessment.business_impact_summary(spark, odd_data, str(tmp_path), settings)
    (report_path,) = tmp_path.glob("business_impact/*/part-*.json")
    summary = json.loads(report_path.read_text())
    conversions = summary["n_smes"] * 0.4 * 0.5 * (summary["lift"] - 1)
    assert summary["extra_revenue_annual_usd"] == pytest.approx(12 * 1014 * conversions)
