"""Tests that SME state is not shuffled between training passes when there are few products."""

from unittest.mock import Mock

import numpy as np

from offerloom.models import neural
from offerloom.settings import NeuralSettings
from tests.support import assert_rows_equal


def test_partition_local_training_avoids_shuffle_and_matches_shuffled_model(
    spark, monkeypatch, capsys
):
    split_df = spark.range(12).selectExpr(
        "string(id DIV 2) AS sme_id",
        "if(id < 2, id + 100, id % 3) AS product_id",
        "1d + id % 5 AS rating",
        "if(id < 3, 'test', 'train') AS split",
    )
    settings = NeuralSettings(max_passes=2, n_copies=7)
    materialise_spy = Mock(wraps=neural.materialise)
    monkeypatch.setattr(neural, "materialise", materialise_spy)
    model, losses = neural.fit_neural(split_df, settings)
    materialise_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out

    monkeypatch.setattr(neural, "MAX_SHARED_VALUES", 0)
    shuffled_model, expected_losses = neural.fit_neural(split_df, settings)
    np.testing.assert_allclose(losses, expected_losses, rtol=1e-12)
    assert_rows_equal(model.smes, shuffled_model.smes)
