"""Tests against hand-computed scores for a portfolio of three SMEs, with and without feedback.

a rates 1: 3, 2: 4           mean 3.5, L2 norm 5
b rates 1: 4, 3: 3           mean 3.5, L2 norm 5    cosine with a: 12/25
c rates 2: 2, 3: 1, 4: 2     mean 5/3, L2 norm 3    cosine with a: 8/15, same sector as a
"""

import math
from datetime import datetime

import pytest

from offerloom.operators.baskets import baskets_of
from offerloom.plans import ingestion, recommendation, serving
from offerloom.plans.portfolio import Portfolio
from offerloom.recommenders import hybrid, item_cf
from offerloom.runtime import create_small_df
from offerloom.settings import DEFAULTS
from offerloom.sources import schemas
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    make_event,
    make_feedback,
    make_ratings_df,
    tight_limits,
    write_table,
)

BASKETS = {"a": {1: 3, 2: 4}, "b": {1: 4, 3: 3}, "c": {2: 2, 3: 1, 4: 2}}
WITH_B, WITH_C = 12 / 25, 1.2 * 8 / 15
PRODUCT_3_LIFT = (WITH_B * (3 - 3.5) + WITH_C * (1 - 5 / 3)) / (WITH_B + WITH_C)
PRODUCT_4_LIFT = 2 - 5 / 3


@pytest.fixture
def folder(tmp_path) -> str:
    ratings = [
        (sme, *item) for sme, basket in BASKETS.items() for item in basket.items()
    ]
    log = [
        make_event(n, s, p, "active", satisfaction_score=r)
        for n, (s, p, r) in enumerate(ratings)
    ]
    sectors = {"a": "retail", "b": "farming", "c": "retail"}
    registry = [
        dict(record_no=n, sme_id=s, sector=sectors[s]) for n, s in enumerate(sectors)
    ]
    write_table(tmp_path, schemas.LOG, log)
    write_table(tmp_path, schemas.REGISTRY, registry)
    for name in (schemas.BUREAU, schemas.CATALOGUE, schemas.CRM_LINES):
        write_table(tmp_path, name, [])
    return str(tmp_path)


def test_user_cf_scores(spark, folder):
    ranked_df = recommendation.user_cf_recommendations(spark, folder).filter(
        "sme_id = 'a'"
    )
    expected = [(1, 4, 3.5 + PRODUCT_4_LIFT), (2, 3, 3.5 + PRODUCT_3_LIFT)]
    assert_rows_equal(ranked_df.select("rank", "product_id", "score"), expected)


def test_item_cf_scores_with_negative_similarities(spark):
    baskets_df = baskets_of(make_ratings_df(spark, BASKETS))
    similarities_df = item_cf.compute_product_similarities(baskets_df)
    # Mean-centred vectors: product 2 is (1/2, 0, 1/3), 3 is (0, -1/2, -2/3) and 4 is (0, 0, 1/3).
    sim_1 = -3 / math.sqrt(26)
    sim_3 = -1.6 / math.sqrt(13)
    sim_4 = 2 / math.sqrt(13)
    product_2_df = similarities_df.filter("product_id = 2").select(
        "other_product_id", "similarity"
    )
    assert_rows_equal(product_2_df, [(1, sim_1), (2, 1.0), (3, sim_3), (4, sim_4)])
    # A product with only negative similarities gets the minimum rating; the lower ID wins ties.
    top_df = item_cf.recommend(baskets_df, similarities_df, n_neighbours=5, n=5).filter(
        "sme_id < 'c'"
    )
    assert_rows_equal(
        top_df, [("a", 1, 4, 4.0), ("a", 2, 3, 1.0), ("b", 1, 2, 1.0), ("b", 2, 4, 1.0)]
    )


def test_hybrid_scores_with_single_and_multiple_catalogue_pages(spark):
    terms = dict(
        requires_bank_account=True, requires_collateral=False, risk_level="high"
    )
    products = [dict(product_id=n, **terms) for n in range(1, 12)]
    products[5] |= dict(requires_bank_account=False, risk_level="low")
    catalogue_df = spark.createDataFrame(make_arrow_table(schemas.CATALOGUE, products))
    applicant_df = create_small_df(
        spark,
        [("a", [1], {9: 5.0}, 100.0, 0, "none", "Kenya", 0.2)],
        """sme_id string, products array<bigint>, predicted map<bigint, double>,
        annual_revenue_usd double, has_bank_account_yn int, collateral_type string, country string,
        default_probability double""",
    )
    expected = [
        (1, 9, 0.7 * 1.0 + 0.3 * 0.75 + 0.1 * 0.7 * 0.8),
        (2, 6, 0.7 * 0.5 + 0.3 * 1.0 + 0.1 * 1.0 * 0.8),
        (3, 2, 0.7 * 0.5 + 0.3 * 0.75 + 0.1 * 0.7 * 0.8),
    ]

    def get_recommendations():
        top_df = hybrid.recommend(
            applicant_df, catalogue_df, DEFAULTS.hybrid, 3, exclude_held=True
        )
        return top_df.select("rank", "product_id", "final_score")

    assert_rows_equal(get_recommendations(), expected)
    with tight_limits():
        assert_rows_equal(get_recommendations(), expected)


def test_feedback_updates_stored_and_subsequent_recommendations(
    spark, folder, tmp_path
):
    write_table(tmp_path, schemas.FEEDBACK, [make_feedback(1, "c", 4, 0.0, 1)])
    output_dir = str(tmp_path / "out")
    changes_df = ingestion.recommendation_refresh(spark, folder, output_dir).filter(
        "sme_id = 'a'"
    )
    sim_c = 1.2 * 8 / (5 * math.sqrt(5))
    score = 3.5 + (WITH_B * (3 - 3.5) + sim_c * (1 - 1.5)) / (WITH_B + sim_c)
    assert_rows_equal(
        changes_df, [("a", 3, 2, 1, score, "moved"), ("a", 4, 1, None, None, "dropped")]
    )
    settings = DEFAULTS.updated(stored={"folder": output_dir})
    updated_df = recommendation.user_cf_recommendations(
        spark, folder, settings=settings
    )
    assert_rows_equal(
        updated_df.filter("sme_id = 'a'").select("product_id", "score"), [(3, score)]
    )


def test_point_in_time_serving_uses_only_prior_feedback(spark, folder, tmp_path):
    events = [
        ("a", 1, 5.0, 1, 9),
        ("a", 1, 1.0, 2, 9),
        ("a", 1, 0.0, 3, 9),
        ("a", 2, 0.0, 3, 9),
    ]
    write_table(
        tmp_path,
        schemas.FEEDBACK,
        [make_feedback(n, *row) for n, row in enumerate(events)],
    )
    sme_means = {(1, 9): 3.5, (1, 10): 4.5, (2, 8): 4.5, (3, 1): 2.5, (5, 1): 3.0}
    requests = [
        dict(sme_id="a", received_at=datetime(2026, 1, *day_hour))
        for day_hour in sme_means
    ]
    base_request = dict(received_at=datetime(2026, 1, 2, 12))
    requests += [
        base_request | dict(sme_profile={"sector": "retail", "n_employees": 0}),
        base_request,
    ]
    requests[-2]["sme_profile"] |= {"annual_revenue_usd": 0.0, "years_in_business": 0.0}
    request_rows = [
        dict(request_id=n, n_wanted=1, **row) for n, row in enumerate(requests)
    ]
    write_table(tmp_path, schemas.REQUESTS, request_rows)

    expected = [
        (n, 1, 200, 4, mean + PRODUCT_4_LIFT, 1)
        for n, mean in enumerate(sme_means.values())
    ]
    # Once a retracts all its ratings, product 1 is a candidate again, and b rates it above its mean.
    expected[-1] = (4, 1, 200, 1, 3.0 + 0.5, 1)
    # The cold-start SME has similarity 0 with b and 1 with a and c, which rate product 2 as 4 and 2.
    expected += [(5, 1, 200, 2, 3.0, 2), (6, 0, 400, None, None, None)]
    assert_rows_equal(serving.point_in_time_serving(spark, folder), expected)


def test_snapshot_serves_requests_without_raw_tables(spark, odd_data, tmp_path):
    serving.serving_snapshot(spark, odd_data, str(tmp_path / "fitted"))
    requests_df = Portfolio(spark, odd_data).table(schemas.REQUESTS)
    requests_df.write.parquet(str(tmp_path / f"{schemas.REQUESTS}.parquet"))
    write_table(tmp_path, schemas.FEEDBACK, [])
    settings = DEFAULTS.updated(stored={"snapshot": str(tmp_path / "fitted")})
    responses_df = serving.serve_requests(spark, str(tmp_path), settings=settings)
    assert_matches_reference_sql(responses_df, "serve_requests", odd_data)
    point_in_time_df = serving.point_in_time_serving(
        spark, str(tmp_path), settings=settings
    )
    assert_rows_equal(point_in_time_df, responses_df.select(point_in_time_df.columns))
