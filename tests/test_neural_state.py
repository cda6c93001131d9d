"""Tests that neural training packs the state of many SMEs into each row."""

from offerloom.models import neural
from offerloom.settings import NeuralSettings
from tests.support import assert_rows_equal


def test_training_state_packs_all_smes_into_few_rows(spark):
    split_df = spark.range(2_000).selectExpr(
        "string(id DIV 2) AS sme_id",
        "id % 7 AS product_id",
        "1d + id % 5 AS rating",
        "if(id < 21, 'test', 'train') AS split",
    )
    settings = NeuralSettings(max_passes=2)
    sme_state_df, _ = neural._build_initial_state(split_df, settings)
    assert sme_state_df.count() < 10
    model, _ = neural.fit_neural(split_df, settings)
    trained_smes_df = model.smes.filter(
        "exists(embedding, value -> value != 0)"
    ).select("sme_id")
    assert_rows_equal(trained_smes_df, [(str(n),) for n in range(10, 1_000)])
    assert model.smes.count() == 990
