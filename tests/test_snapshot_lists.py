"""Tests for neighbour lists in the serving snapshot."""

from offerloom.plans.portfolio import Portfolio
from offerloom.recommenders.snapshot import Snapshot
from offerloom.runtime import create_small_df
from tests.support import assert_rows_equal


def test_snapshot_does_not_reaggregate_neighbour_lists(spark, odd_data, capsys):
    portfolio = Portfolio(spark, odd_data)
    neighbour_rows = [(portfolio.baskets.first().sme_id, ["z", "y"], [0.9, 0.8])]
    schema = "sme_id string, neighbour_ids array<string>, similarities array<double>"
    neighbour_lists = create_small_df(spark, neighbour_rows, schema)
    inputs = (
        portfolio.features,
        portfolio.baskets,
        neighbour_lists,
        portfolio.look_alikes,
        portfolio.catalogue,
    )
    smes = Snapshot.of(*inputs).smes
    smes.explain()
    assert "collect_list(struct(rank" not in capsys.readouterr().out
    assert_rows_equal(
        smes.filter("size(neighbour_ids) > 0").select(neighbour_lists.columns),
        neighbour_rows,
    )
