"""Tests that recommenders share a single aggregation of ratings into baskets."""

from unittest.mock import Mock

from offerloom.plans import portfolio


def test_neighbour_and_item_recommenders_share_baskets(spark, odd_data, monkeypatch):
    baskets_spy = Mock(wraps=portfolio.baskets_of)
    monkeypatch.setattr(portfolio, "baskets_of", baskets_spy)
    recommenders = portfolio.Recommenders(portfolio.Portfolio(spark, odd_data))
    assert recommenders.tastes.count() == recommenders.baskets.count() > 0
    assert baskets_spy.call_count == 1
