"""Tests that offers for established SMEs are built from pre-sorted lists."""

from offerloom.plans import serving
from offerloom.plans.portfolio import Portfolio
from offerloom.recommenders import routing


def test_history_offers_are_not_reranked(spark, odd_data, capsys):
    portfolio = Portfolio(spark, odd_data)
    offers = serving._build_history_offers(
        portfolio, routing.assign_serving_modes(portfolio.baskets, 0.3)
    )
    offers.explain()
    assert "Window" not in capsys.readouterr().out
    assert {row.served_by for row in offers.collect()} == {routing.HYBRID, routing.CF}
