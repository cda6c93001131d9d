"""Tests for joining profile attributes to each SME's neighbours."""

from offerloom.recommenders.user_cf import with_neighbour_profiles
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal


def test_joins_neighbour_profiles_without_sort(spark, capsys):
    neighbours_df = create_small_df(
        spark, [("a", "b"), ("a", "c")], "sme_id string, neighbour_id string"
    )
    schema = "sme_id string, sector string, annual_revenue_usd double"
    enriched_df = with_neighbour_profiles(
        neighbours_df, create_small_df(spark, [("b", "retail", 9.0)], schema)
    )
    enriched_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(enriched_df, [("a", "b", "retail", 9.0), ("a", "c", None, None)])
