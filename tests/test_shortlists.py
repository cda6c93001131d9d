"""Tests that candidate pruning reduces the products Spark ranks without changing the top N."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from offerloom.operators.scoring import score_pages
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.recommenders import blend, hybrid
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def models(spark, odd_data) -> Recommenders:
    portfolio = Portfolio(spark, odd_data)
    return Recommenders(portfolio, portfolio.ratings)


def _assert_pruning_preserves_results(module, recommend, monkeypatch) -> None:
    scored_dfs = []

    def spy_score_pages(*args):
        scored_dfs.append(score_pages(*args))
        return scored_dfs[-1]

    monkeypatch.setattr(module, "score_pages", spy_score_pages)
    assert_rows_equal(recommend(3), recommend(10_000).filter("rank <= 3"))
    n_shortlisted, n_total = (
        df.agg(F.sum(size("page"))).first()[0] for df in scored_dfs
    )
    assert n_shortlisted < n_total / 2


def test_blend_pruning_preserves_top_n(models, monkeypatch):
    _assert_pruning_preserves_results(blend, models.by_blend, monkeypatch)


def test_hybrid_pruning_preserves_top_n(models, monkeypatch):
    _assert_pruning_preserves_results(hybrid, models.by_hybrid, monkeypatch)
