"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date
from pathlib import Path

import numpy as np
from pyspark.sql.functions import col, lit

from offerloom.functions.hashing import hash_bucket
from offerloom.operators.encoding import (
    build_category_codes,
    join_category_codes,
    fill_defaults,
)
from offerloom.operators.features import get_earliest_profiles
from offerloom.operators.joins import join_lookup
from offerloom.operators.ratings import best_ratings
from offerloom.plans import live, recommendation, streams
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders.cold_start import REQUEST_KEYS, LookAlikes
from offerloom.runtime import materialise, create_small_df
from offerloom.search import by_profile
from offerloom.sources.store import Store
from offerloom.streaming import hand_overs
from offerloom.streaming.answers import OnboardingDesk
from tests.support import assert_rows_equal, tight_limits


def _get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _corrupt_other_partitions(table_dir: Path, partition: str) -> None:
    """Corrupt every partition except `partition`, so a read without partition pruning fails."""
    other_files = [
        path
        for path in table_dir.glob("*/*=*/*.parquet")
        if path.parent.name != partition
    ]
    assert other_files
    for path in other_files:
        path.write_bytes(b"unreadable")


def test_ratings_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, odd_data, capsys
):
    plan = _get_query_plan(best_ratings(Portfolio(spark, odd_data).log), capsys)
    assert re.search(r"PushedFilters: .*In\(interaction_type", plan)
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def test_registry_is_deduplicated_before_shuffle(spark, odd_data, capsys):
    plan = _get_query_plan(
        get_earliest_profiles(Portfolio(spark, odd_data).registry).select("sector"),
        capsys,
    )
    assert "row_number(), 1, Partial" in plan
    assert "ReadSchema: struct<record_no:bigint,sme_id:string,sector:string>" in plan


def test_eligibility_explodes_products_after_last_shuffle(spark, odd_data, capsys):
    plan = _get_query_plan(recommendation.product_eligibility(spark, odd_data), capsys)
    assert plan.index("Generate") < plan.index("Exchange")
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_attribution_pushes_down_date_filter(spark, odd_data, capsys):
    plan = _get_query_plan(live.ab_adoption_readout(spark, odd_data), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(interaction_date", plan)
    assert "NestedLoop" not in plan


def test_hybrid_selects_top_n_before_explode(spark, odd_data, capsys):
    plan = _get_query_plan(
        Recommenders(Portfolio(spark, odd_data)).by_hybrid(5), capsys
    )
    assert re.search(r"explode\(transform\(slice\(sort_array", plan)


def test_blend_selects_top_n_before_explode(spark, odd_data, capsys):
    plan = _get_query_plan(Recommenders(Portfolio(spark, odd_data)).by_blend(5), capsys)
    assert re.search(r"explode\(transform\(slice\(sort_array", plan)


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, capsys):
    skewed_df = spark.range(200).selectExpr(
        "id AS sme_id", "least(id % 9, 4) AS product_id"
    )
    with tight_limits():
        joined = join_lookup(
            skewed_df, spark.range(9).toDF("product_id"), ["product_id"], "sme_id"
        )
    assert re.search(
        r"hashpartitioning\(product_id#\d+L, _salt", _get_query_plan(joined, capsys)
    )
    assert joined.count() == 200


def test_single_event_batch_reads_one_state_partition(spark, odd_data, tmp_path):
    streams.stream_mode_transitions(spark, odd_data, str(tmp_path))
    state = Store(spark, tmp_path).read("earliest_products")
    sme_id, _, bucket = state.first()
    _corrupt_other_partitions(tmp_path / "earliest_products", f"bucket={bucket}")
    adoption = [(sme_id, 1, date(1990, 1, 1))]
    batch = create_small_df(
        spark, adoption, "sme_id string, product_id bigint, day date"
    )
    assert hand_overs.compute_state_updates(state, batch).first().before


def test_single_request_reads_one_index_partition_and_one_basket_partition(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(by_profile, "CELL_SIZE", 40)
    portfolio = Portfolio(spark, small_data)
    smes = fill_defaults(
        portfolio.features.join(portfolio.baskets, "sme_id", "left_semi")
    )
    model = LookAlikes.fit(portfolio.encoder, smes, k=1)
    service = OnboardingDesk.lay_out(model, portfolio.baskets, Store(spark, tmp_path))

    # Build the request from a profile whose own cell is guaranteed to contain its top two matches.
    tree = model.index.tree
    vectors = portfolio.encoder.profile_vectors(smes).collect()
    points = tree.metric.points(np.array([row.features for row in vectors]))
    rows, cells = tree.cells_within(
        points, np.sort(points @ points.T)[:, -2] - 1e-6, 1.0
    )
    query_idx = np.flatnonzero(np.bincount(rows) == 1)[0]
    profile = smes.filter(col("sme_id") == vectors[query_idx].sme_id)
    request = materialise(
        profile.drop("sme_id").withColumns(dict.fromkeys(REQUEST_KEYS, lit(3)))
    )
    expected = service.answer(request).collect()
    assert expected[0].product_ids

    (basket_partition,) = profile.select(
        hash_bucket("sme_id", service.n_shelves)
    ).first()
    _corrupt_other_partitions(
        tmp_path / "profile_index", f"bucket={cells[rows == query_idx][0]}"
    )
    _corrupt_other_partitions(tmp_path / "baskets", f"shelf={basket_partition}")
    assert_rows_equal(service.answer(request), expected)


def test_category_codes_too_large_to_broadcast_use_salted_join(spark, capsys):
    smes = spark.range(200).selectExpr(
        "id AS sme_id", "string(least(id % 9, 4)) AS country"
    )
    with tight_limits():
        encoded = join_category_codes(
            smes, build_category_codes(smes, ["country"]), {"country": col("country")}
        )
    assert re.search(
        r"hashpartitioning\(_value#\d+, _salt", _get_query_plan(encoded, capsys)
    )
    assert encoded.filter("country_enc = int(country)").count() == 200
