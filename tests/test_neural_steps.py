"""Tests for the NumPy routines used in neural training."""

import tracemalloc

import numpy as np
import pytest

from offerloom.models.network import Network, scatter_add_rows
from offerloom.settings import NeuralSettings


def test_scatter_add_accumulates_duplicate_indices():
    matrix = np.ones((3, 2))
    scatter_add_rows(matrix, np.array([2, 0, 2]), np.array([[1.0, 2], [3, 4], [5, 6]]))
    assert matrix.tolist() == [[4, 5], [1, 1], [7, 9]]


def test_logits_for_many_pairs_use_bounded_memory():
    embeddings = np.random.default_rng(0).normal(size=(20_000, 64))
    product_indices = np.arange(20_000) % 3
    network = Network.initial(NeuralSettings(), 0.6).with_products(
        np.arange(3), embeddings[:3]
    )
    tracemalloc.start()
    logits = network.logits(embeddings, product_indices)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < embeddings.nbytes / 4
    assert logits[-5:] == pytest.approx(
        network.logits(embeddings[-5:], product_indices[-5:]), abs=1e-12
    )
