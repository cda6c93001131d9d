"""Tests that a saved model covers all training SMEs but only ranks for the evaluated ones."""

import pytest

from offerloom.operators.splits import TRAIN, side
from offerloom.plans import assessment
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import materialise
from offerloom.settings import DEFAULTS
from offerloom.sources.store import Store
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("name", "table"), [("baseline", "sme_parameters"), ("neural", "sme_embeddings")]
)
def test_recommends_only_for_target_smes(spark, odd_data, tmp_path, name, table):
    portfolio = Portfolio(spark, odd_data, DEFAULTS.updated(neural={"max_passes": 1}))
    train_smes_df = side(portfolio.split, TRAIN).select("sme_id").distinct()
    target_smes_df = materialise(train_smes_df.orderBy("sme_id").limit(2))
    store = Store(spark, tmp_path)
    ranked_df = assessment._fit_save_and_recommend(
        portfolio, name, store, target_smes_df, 3
    )
    assert_rows_equal(
        ranked_df.groupBy("sme_id").count(),
        [(sme, 3) for (sme,) in target_smes_df.collect()],
    )
    assert (
        store.read(f"evaluated_models/{name}/{table}").count()
        == train_smes_df.count()
        > 2
    )
