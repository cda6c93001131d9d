"""Tests for scoring all products with the neural model."""

import numpy as np
import pytest

from offerloom.models.network import Network
from offerloom.models.neural import NeuralModel
from offerloom.runtime import create_small_df, get_task_count
from offerloom.settings import NeuralSettings


@pytest.mark.parametrize("hidden_layers", [(64, 32, 16), ()])
def test_grid_logits_match_pairwise_logits(hidden_layers):
    sme_embeddings, product_embeddings = np.random.default_rng(0).normal(
        size=(2, 5, 64)
    )
    base_network = Network.initial(
        NeuralSettings(hidden_layers=hidden_layers), mean=0.6
    )
    network = base_network.with_weights(base_network.weights + 0.01).with_products(
        np.arange(5), product_embeddings
    )
    pairwise_logits = [
        network.logits(sme_embeddings, np.full(5, index)) for index in range(5)
    ]
    assert network.grid_logits(sme_embeddings) == pytest.approx(
        np.column_stack(pairwise_logits), abs=1e-12
    )


def test_single_partition_embeddings_are_scored_across_all_tasks(spark):
    embeddings = np.random.default_rng(0).normal(size=(30, 64)).tolist()
    products_df = create_small_df(
        spark, enumerate(embeddings), "product_id bigint, embedding array<float>"
    )
    smes_df = products_df.selectExpr("string(product_id) AS sme_id", "embedding")
    ranked_df = NeuralModel(
        Network.initial(NeuralSettings(), 0.6), smes_df, products_df
    ).recommend(2)
    assert ranked_df.rdd.getNumPartitions() == get_task_count(spark)
    assert ranked_df.count() == 60
