"""The neural recommender's layers (NeuMF; He et al., 2017), computed locally on each shard.

Each embedding has two halves. The GMF halves of an SME and a product are multiplied element-wise,
the MLP halves pass through the hidden layers, and a single output unit combines both results.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from offerloom.functions.arrays import search_sorted_ids, sigmoid
from offerloom.settings import NeuralSettings

INIT_STD = 0.1
NO_PRODUCTS = np.zeros(0, np.int64)

# Batch size small enough for the activations to stay in the CPU cache.
PAIRS_AT_ONCE = 256


class Network:
    """The weights shared by all SMEs, exposed as named views into one flat vector.

    ``products`` has one embedding for each of ``product_ids``, plus a final all-zero embedding
    for unknown products.
    """

    def __init__(
        self,
        settings: NeuralSettings,
        product_ids: np.ndarray,
        weights: np.ndarray | None = None,
    ):
        self.settings = settings
        self.product_ids = product_ids
        size = settings.embedding_size
        widths = (2 * size, *settings.hidden_layers)
        # The last row of every layer is its bias.
        shapes = [
            (len(product_ids) + 1, 2 * size),
            *[(n_in + 1, n_out) for n_in, n_out in pairwise(widths)],
            (size + widths[-1] + 1, 1),
        ]
        end_offsets = np.cumsum([rows * columns for rows, columns in shapes])
        self.weights = (
            np.zeros(end_offsets[-1])
            if weights is None
            else np.array(weights, np.float64)
        )
        views = map(np.reshape, np.split(self.weights, end_offsets[:-1]), shapes)
        self.products, *self.hidden, self.output = views

    def __reduce__(self):
        return Network, (self.settings, self.product_ids, self.weights)

    @classmethod
    def initial(cls, settings: NeuralSettings, mean: float) -> "Network":
        """Randomly initialise a network with no products and an output close to ``mean``."""
        network = cls(settings, NO_PRODUCTS)
        rng = np.random.default_rng(settings.seed)
        for layer in network.hidden:
            layer[:-1] = rng.normal(0, np.sqrt(2 / len(layer)), layer[:-1].shape)
        network.output[:-1] = rng.normal(0, INIT_STD, network.output[:-1].shape)
        mean = np.clip(mean, 0.001, 0.999)
        network.output[-1] = np.log(mean / (1 - mean))
        return network

    def with_weights(self, weights: np.ndarray | None) -> "Network":
        """Return a network of the same shape with a copy of ``weights``, or zeros if ``None``."""
        return Network(self.settings, self.product_ids, weights)

    @property
    def layers(self) -> np.ndarray:
        """The flat weights, excluding the embeddings of known products."""
        return self.weights[self.products[:-1].size :]

    def with_products(
        self, product_ids: np.ndarray, embeddings: np.ndarray
    ) -> "Network":
        """Return a network with a copy of these layers and the given product embeddings."""
        return Network(self.settings, product_ids, np.append(embeddings, self.layers))

    def slots(self, products: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each product ID; unknown IDs map to the last row."""
        positions, is_known = search_sorted_ids(self.product_ids, products)
        return np.where(is_known, positions, len(self.product_ids))

    def logits(
        self, sme_embeddings: np.ndarray, product_indices: np.ndarray
    ) -> np.ndarray:
        """Return the logit for each pair of SME embedding and product index."""
        split_points = range(PAIRS_AT_ONCE, len(product_indices), PAIRS_AT_ONCE)
        batches = zip(
            np.split(sme_embeddings, split_points),
            np.split(product_indices, split_points),
        )
        return np.concatenate([self._forward(*batch, None)[0] for batch in batches])

    def grid_logits(self, sme_embeddings: np.ndarray) -> np.ndarray:
        """Return the logits for every SME (row) and product (column).

        The first layer is computed once per SME and once per product, rather than once per pair.
        """
        size = self.settings.embedding_size
        products = self.products[:-1]
        first_layer, *remaining_layers = *self.hidden, self.output[size:]
        logits = (sme_embeddings[:, :size] * self.output[:size, 0]) @ products[
            :, :size
        ].T
        sme_projections = (
            sme_embeddings[:, size:] @ first_layer[:size] + first_layer[-1]
        )
        product_projections = products[:, size:] @ first_layer[size:-1]
        batch_size = max(1, 2 * PAIRS_AT_ONCE // len(products))
        for start in range(0, len(sme_embeddings), batch_size):
            batch_slice = slice(start, start + batch_size)
            activation = (
                sme_projections[batch_slice, None] + product_projections
            ).reshape(-1, first_layer.shape[1])
            for layer in remaining_layers:
                activation = np.maximum(activation, 0, out=activation) @ layer[:-1]
                activation += layer[-1]
            logits[batch_slice] += activation.reshape(-1, len(products))
        return logits

    def gradients(
        self,
        sme_embeddings: np.ndarray,
        product_indices: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and SME embedding gradients of the summed cross-entropy, with dropout."""
        size = self.settings.embedding_size
        logits, activations, concatenated = self._forward(
            sme_embeddings, product_indices, rng
        )
        gradient = self.with_weights(None)
        error = (sigmoid(logits) - targets)[:, None]
        error = _backward(self.output, gradient.output, concatenated, error)
        gmf_error = error[:, :size]
        error = error[:, size:]
        for depth in reversed(range(len(self.hidden))):
            error = error * (activations[depth + 1] > 0) / (1 - self.settings.dropout)
            error = _backward(
                self.hidden[depth], gradient.hidden[depth], activations[depth], error
            )
        product_gradients = np.hstack(
            [gmf_error * sme_embeddings[:, :size], error[:, size:]]
        )
        scatter_add_rows(gradient.products, product_indices, product_gradients)
        sme_gradients = np.hstack(
            [gmf_error * self.products[product_indices, :size], error[:, :size]]
        )
        return gradient.weights, sme_gradients

    def _forward(
        self,
        sme_embeddings: np.ndarray,
        product_indices: np.ndarray,
        rng: np.random.Generator | None,
    ):
        size = self.settings.embedding_size
        dropout = self.settings.dropout
        products = self.products[product_indices]
        activations = [np.hstack([sme_embeddings[:, size:], products[:, size:]])]
        for layer in self.hidden:
            activation = activations[-1] @ layer[:-1]
            activation += layer[-1]
            np.maximum(activation, 0, out=activation)
            if rng is not None:
                activation *= (rng.random(activation.shape) >= dropout) * (
                    1 / (1 - dropout)
                )
            activations.append(activation)
        concatenated = np.hstack(
            [sme_embeddings[:, :size] * products[:, :size], activations[-1]]
        )
        return (
            (concatenated @ self.output[:-1] + self.output[-1])[:, 0],
            activations,
            concatenated,
        )


def scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` in place to the rows at ``row_indices``, which may contain duplicates.

    Uses a flat view, on which ``np.add.at`` is much faster.
    """
    flat_indices = row_indices[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), updates.ravel())


def _backward(
    layer: np.ndarray, gradient: np.ndarray, inputs: np.ndarray, error: np.ndarray
) -> np.ndarray:
    """Write a layer's ``gradient`` in place and return the error backpropagated to its inputs."""
    gradient[:-1], gradient[-1] = inputs.T @ error, error.sum(axis=0)
    return error @ layer[:-1].T


@dataclass
class Adam:
    """Adam (Kingma and Ba, 2015) with the standard decay rates, updating ``weights`` in place."""

    weights: np.ndarray
    learning_rate: float
    n_steps: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self.n_steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        step_size = (
            self.learning_rate
            * np.sqrt(1 - 0.999**self.n_steps)
            / (1 - 0.9**self.n_steps)
        )
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-8)
