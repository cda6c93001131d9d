"""Tests for evaluation metrics, the blended recommender and resuming the monthly backtest."""

from math import log2

import pytest
from pyspark.sql.functions import array

from offerloom.evaluation import backtests, metrics
from offerloom.operators import scoring
from offerloom.operators.joins import cross_join_pages
from offerloom.plans import assessment, recommendation
from offerloom.recommenders import blend
from offerloom.runtime import create_small_df
from offerloom.settings import DEFAULTS
from offerloom.sources.schemas import CATALOGUE, CRITERIA_SCHEMA
from offerloom.sources.store import Store, StoredTable
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
)


def _make_rankings_df(spark, rankings: dict[str, list[int]]):
    rows = [
        (sme, rank, p)
        for sme, product_ids in rankings.items()
        for rank, p in enumerate(product_ids, 1)
    ]
    return create_small_df(spark, rows, "sme_id string, rank int, product_id bigint")


def test_ranking_metrics_match_hand_computed_values(spark):
    relevant = [("spread", [2, 4, 9]), ("perfect", [2, 4]), ("unserved", [1])]
    truth_df = create_small_df(spark, relevant, "sme_id string, relevant array<bigint>")
    ranked_df = _make_rankings_df(spark, {"spread": [1, 2, 3, 4, 5], "perfect": [2, 4]})
    metrics_df = metrics.join_recommendations_to_truth(truth_df, ranked_df).select(
        "sme_id",
        array(metrics.precision(0), metrics.precision(1), metrics.precision(5)),
        array(metrics.recall(1), metrics.recall(2)),
        metrics.average_precision(5),
        array(metrics.ndcg_of_cut_list(3), metrics.ndcg(3), metrics.standard_ndcg(3)),
    )
    rank2_discount = 1 / log2(3)
    ndcgs = [
        rank2_discount,
        rank2_discount / (1 + rank2_discount),
        rank2_discount / (1.5 + rank2_discount),
    ]
    assert_rows_equal(
        metrics_df,
        [
            ("spread", [0.0, 0.0, 0.4], [0.0, 1 / 3], (1 / 2 + 2 / 4) / 3, ndcgs),
            ("perfect", [0.0, 1.0, 0.4], [0.5, 1.0], 1.0, [1.0] * 3),
            ("unserved", [0.0] * 3, [0.0] * 2, 0.0, [0.0] * 3),
        ],
    )


def test_coverage_and_rating_errors_match_hand_computed_values(spark):
    ranked_df = _make_rankings_df(spark, {"a": [1, 2], "b": [2, 3], "c": [4, 5]})
    coverage_df = metrics.coverage_by_cutoff(ranked_df, spark.range(8), [1, 2])
    assert_rows_equal(coverage_df, [(1, 3 / 8), (2, 5 / 8)])
    pairs = [(3.0, 3.0), (5.0, 1.0), (2.0, None)]
    scored_df = create_small_df(spark, pairs, "rating double, prediction double")
    assert_rows_equal(
        scored_df.agg(*metrics.rating_error_aggregates()), [(8**0.5, 2.0)]
    )


def test_blend_weights_signals_and_penalises_unsuitable_products(spark):
    base_product = dict(
        category="savings", requires_collateral=False, requires_bank_account=False
    )
    products = [
        base_product | {"product_id": 1},
        base_product | {"product_id": 2, "category": "credit", "risk_level": "high"},
        base_product | {"product_id": 3, "min_revenue_usd": 501},
        base_product | {"product_id": 4},
        base_product | {"product_id": 5},
    ]
    criteria = [
        (1, 0, [" Tech", None]),
        (2, 300, []),
        (3, None, [None]),
        (4, None, ["retail"]),
    ]
    catalogue_df = spark.createDataFrame(make_arrow_table(CATALOGUE, products))
    terms_df = blend.build_suitability_terms(
        catalogue_df, create_small_df(spark, criteria, CRITERIA_SCHEMA)
    )
    signals = [(1, 3.0, 5.0), (2, None, 5.0), (3, 1.0, 5.0), (4, None, 5.0)]
    scored_df = create_small_df(
        spark, signals, "product_id bigint, by_items double, by_factors double"
    )
    sme_df = create_small_df(
        spark,
        [("a", "tech", "Kenya", "none", 500.0, 1, 298, {1: 5.0, 2: 5.0})],
        """sme_id string, sector string, country string, collateral_type string,
        annual_revenue_usd double, has_bank_account_yn int, credit int,
        by_neighbours map<bigint, double>""",
    )
    ranked_df = blend.recommend(
        cross_join_pages(sme_df, terms_df.join(scored_df, "product_id")),
        DEFAULTS.blend,
        n=5,
    )
    assert_rows_equal(
        ranked_df.select("rank", "product_id", "final_score"),
        [
            (1, 1, 0.45 * 0.75 + 0.35 + 0.2),
            (2, 2, (0.45 + 0.35 + 0.2) * 0.7),
            (3, 4, (0.45 * 0.5 + 0.35 + 0.2) * 0.8),
            (4, 3, (0.35 + 0.2 * 0.75) * 0.7),
        ],
    )
    flagged_df = ranked_df.where("suitability < 1").select(
        "product_id", "low_credit", "off_sector"
    )
    assert_rows_equal(
        flagged_df, [(2, True, False), (3, False, False), (4, False, True)]
    )


def test_blend_recommends_only_unrated_products_to_every_sme_with_ratings(
    spark, odd_data
):
    offers_pdf = recommendation.three_signal_blend(spark, odd_data).toPandas()
    rated_pairs = {
        (sme, product)
        for sme, product, _ in run_reference_sql("build_ratings", odd_data)[1]
    }
    assert set(offers_pdf.sme_id) == {sme for sme, _ in rated_pairs}
    assert rated_pairs.isdisjoint(zip(offers_pdf.sme_id, offers_pdf.product_id))
    assert offers_pdf.final_score.between(0, 1).all()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "PAGE_PRODUCTS", 30)
        assert_rows_equal(
            recommendation.three_signal_blend(spark, odd_data),
            offers_pdf.values.tolist(),
        )


def test_blend_outperforms_item_cf_on_held_out_ratings(spark, medium_data):
    results_df = assessment.blend_comparison(spark, medium_data).where("k = 5")
    precision = dict(results_df.select("model_name", "precision_at_k").collect())
    assert precision["blend"] > precision["item_cf"] > 0


def test_restarted_backtest_keeps_committed_months(
    spark, odd_data, tmp_path, monkeypatch
):
    similarities_table = Store(spark, tmp_path).table("monthly_similarities")
    original_upsert = StoredTable.upsert

    def fail_on_second_commit(table, df):
        if table.folder == similarities_table.folder and table.exists():
            raise InterruptedError
        original_upsert(table, df)

    monkeypatch.setattr(backtests, "MONTHS_PER_COMMIT", 4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", fail_on_second_commit)
        assessment.monthly_retrain_backtest(spark, odd_data, str(tmp_path))
    result_df = assessment.monthly_retrain_backtest(spark, odd_data, str(tmp_path))

    assert_matches_reference_sql(result_df, "monthly_retrain_backtest", odd_data)
    commit_dfs = [
        spark.read.parquet(folder) for folder in similarities_table.current_folders()
    ]
    assert [df.select("month_start").distinct().count() for df in commit_dfs] == [4, 2]
