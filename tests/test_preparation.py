"""Tests for features, encoders, splits, summaries and the preparation job's output artefacts."""

import logging
import math
from collections import Counter
from datetime import date

import pytest

from offerloom.evaluation.monitoring import ARM_SHARES, assign_arms
from offerloom.operators import market, splits
from offerloom.operators.encoding import FeatureEncoder
from offerloom.operators.features import credit_score, sme_features
from offerloom.operators.ratings import best_ratings
from offerloom.operators.matrix import StoredMatrix
from offerloom.plans import exploration, preparation
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import create_small_df
from offerloom.sources.schemas import BUREAU, REGISTRY
from offerloom.sources.store import Store
from offerloom.sources.validation import InvalidInput, require_range
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    query,
    make_ratings_df,
)


def test_validation_reports_missing_columns_and_out_of_range_ratings(spark):
    ratings = make_ratings_df(spark, {"a": {1: 7}})
    with pytest.raises(InvalidInput, match="interaction_type, satisfaction_score"):
        best_ratings(ratings)
    with pytest.raises(InvalidInput, match="rating is outside"):
        require_range(ratings, "rating", 1, 5)


def test_sme_features_use_latest_bureau_pull(spark):
    registry = make_arrow_table(REGISTRY, [{"record_no": 1, "sme_id": "a"}])
    pulls = [
        {"bureau_id": f"b{d}", "sme_id": "a", "pull_date": date(2025, 1, d)}
        for d in (2, 1)
    ]
    features = sme_features(
        *map(spark.createDataFrame, (registry, make_arrow_table(BUREAU, pulls)))
    )
    assert_rows_equal(
        features.select("sme_id", "bureau_id", "has_default"), [("a", "b2", 0)]
    )


def test_credit_score_rounds_half_to_even(spark):
    smes = create_small_df(
        spark,
        [(None, None, 0, 1), (0.0, 4.0, 0, 0), (1e9, 99.0, 1, 1)],
        "annual_revenue_usd double, years_in_business double,"
        " has_previous_loan int, has_bank_account_yn int",
    )
    assert_rows_equal(smes.select(credit_score()), [(128,), (42,), (850,)])


def test_split_sizes_are_unaffected_by_floating_point_error(spark):
    ratings = make_ratings_df(
        spark, {f"s{n}": {1: 4} for n in range(15)} | {"only": {2: 4}}
    )
    counts = splits.count_split_by_product(splits.stratified_split(ratings, 0.2))
    assert_rows_equal(counts, [(1, 12, 3, 0.2), (2, 0, 1, 1.0)])


@pytest.mark.parametrize(
    "revenues, expected",
    [([None], []), ([100.0, 100.0], [(1, 1.5, 2.0, 0), (2, 2.0, 2.5, 2)])],
)
def test_histogram_handles_null_or_constant_revenue(spark, revenues, expected):
    registry = create_small_df(spark, zip(revenues), "annual_revenue_usd double")
    histogram = market.compute_revenue_histogram(registry, n_bins=2)
    assert_rows_equal(
        histogram.select("bin_no", "log_low", "log_high", "n_records"), expected
    )


def test_arm_assignment_matches_shares_and_varies_by_experiment(spark):
    n = 20_000
    smes = spark.range(n).selectExpr("concat('SME_', id) AS sme_id")
    arms, other_arms = (
        dict(assign_arms(smes, name).collect()) for name in ("one", "two")
    )
    assert arms != other_arms
    for arm, count in Counter(arms.values()).items():
        share = ARM_SHARES[arm]
        assert abs(count - n * share) <= 4 * math.sqrt(n * share * (1 - share))


def test_approx_market_profile_is_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    estimates = {
        row[0]: row
        for row in exploration.approx_market_profile(spark, data_dir).collect()
    }
    _, exact = query(
        """SELECT product_id, count(*), count(DISTINCT sme_id),
                  list_sort(list(amount_requested_usd) FILTER (NOT isnan(amount_requested_usd)))
           FROM product_interactions WHERE product_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    assert len(estimates) == len(exact)
    for product_id, n_events, n_smes, amounts in exact:
        estimate = estimates[product_id]
        assert estimate.n_events == n_events
        assert abs(estimate.n_smes - n_smes) <= max(2, 0.05 * n_smes)
        for quantile, value in zip((0.25, 0.5, 0.75), estimate[3:]):
            if amounts is None:
                assert value is None
                continue
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            assert (
                min(abs(r - quantile * len(amounts)) for r in ranks)
                <= 0.01 * len(amounts) + 1
            )


def test_preparation_writes_artefacts_for_downstream_jobs(
    spark, odd_data, tmp_path, caplog
):
    store = Store(spark, tmp_path)
    store.write("train_ratings", spark.range(3))
    with caplog.at_level(logging.WARNING):
        preparation.prepare_model_inputs(spark, odd_data, store.folder)

    assert f"{REGISTRY}.country is null" in caplog.text
    assert_matches_reference_sql(store.read("train_ratings"), "train_ratings", odd_data)
    assert_matches_reference_sql(store.read("split_counts"), "split_balance", odd_data)
    scores = store.read("sme_features").select("sme_id", "credit_score")
    assert_matches_reference_sql(scores, "derived_credit_score", odd_data)
    (train_block,) = StoredMatrix(store, "train_matrix").blocks()
    (full_block,) = StoredMatrix(store, "user_item_matrix").blocks()
    assert train_block.columns == full_block.columns
    scaled = store.read("sme_features_scaled")
    reencoded = FeatureEncoder.load(store).model_vectors(
        Portfolio(spark, odd_data).features
    )
    assert_rows_equal(reencoded.select(scaled.columns), scaled)
