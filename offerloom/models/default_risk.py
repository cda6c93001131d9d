"""A model that predicts an SME's probability of default from its profile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit

from offerloom.functions.arrays import (
    chunks,
    cross_entropy,
    sigmoid,
    to_matrix,
    to_numpy,
)
from offerloom.functions.numeric import null_to_zero
from offerloom.operators.encoding import FeatureEncoder
from offerloom.operators.totals import sum_of_batches
from offerloom.runtime import materialise, shard_count
from offerloom.sources.store import Store

PREDICTORS = (
    "annual_revenue_usd",
    "n_employees",
    "years_in_business",
    "has_bank_account_yn",
    "has_mobile_money_yn",
    "has_previous_loan",
    "bureau_score",
    "country_enc",
    "sector_enc",
)
MAX_ITERATIONS = 100
SMES_PER_BLOCK = 64
BLOCKS_PER_BATCH = 128

# Fitting stops after a step whose expected reduction in log loss per SME is below this threshold.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class DefaultModel:
    """A logistic regression on the unscaled ``PREDICTORS``, with the encoder used in training."""

    encoder: FeatureEncoder
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, encoder: FeatureEncoder, features: DataFrame) -> "DefaultModel":
        """Minimise the summed log loss on ``has_default`` plus an L2 penalty of ``|w|^2 / 2``."""
        n_smes, n_defaulted = features.agg(
            count("*"), null_to_zero(F.sum("has_default"))
        ).first()
        if n_defaulted in (0, n_smes):
            return cls(
                encoder,
                math.inf if n_defaulted else -math.inf,
                (0.0,) * len(PREDICTORS),
            )
        inputs = array(lit(1.0), *PREDICTORS).alias("inputs")
        examples = encoder.with_codes(features).fillna(0).select(inputs, "has_default")
        intercept, *weights = _fit_newton(examples, n_smes).tolist()
        return cls(encoder, intercept, tuple(weights))

    @classmethod
    def load(cls, store: Store) -> "DefaultModel":
        terms = dict(store.read("coefficients").collect())
        weights = tuple(terms[name] for name in PREDICTORS)
        return cls(FeatureEncoder.load(store), terms["intercept"], weights)

    def save(self, store: Store) -> None:
        terms = [("intercept", self.intercept), *zip(PREDICTORS, self.weights)]
        self.encoder.save(store)
        store.write_rows("coefficients", terms, "term string, weight double")

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``default_probability`` to rows of the SME view."""
        terms = [
            weight * null_to_zero(name)
            for name, weight in zip(PREDICTORS, self.weights)
        ]
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        encoded = self.encoder.with_codes(features)
        return encoded.select(
            *features.columns, probability.alias("default_probability")
        )


def _fit_newton(examples: DataFrame, n_examples: int) -> np.ndarray:
    """Fit the coefficients by Newton's method, halving any step that increases the loss.

    With ten coefficients the Hessian is cheap to aggregate, and the fit converges in about eight
    scans, whereas MLlib's quasi-Newton solver needs dozens.
    """
    n_shards = shard_count(examples.sparkSession, n_examples)
    shards = materialise(
        examples.mapInArrow(_pack_into_blocks, "block binary")
    ).coalesce(n_shards)
    penalty = np.diag([0.0] + [1.0] * len(PREDICTORS))
    best = np.zeros(len(penalty))
    best_loss = math.inf
    step = np.zeros(len(penalty))
    for _ in range(MAX_ITERATIONS):
        candidate = best - step
        sums = sum_of_batches(
            shards, n_shards, partial(_sum_block_loss_terms, coefficients=candidate)
        )
        (loss,), gradient, hessian = np.split(sums, [1, 1 + len(candidate)])
        loss += candidate @ penalty @ candidate / 2
        if loss > best_loss:
            step /= 2
            continue
        best = candidate
        best_loss = loss
        gradient = gradient + penalty @ candidate
        step = np.linalg.solve(hessian.reshape(penalty.shape) + penalty, gradient)
        if gradient @ step < TOLERANCE * n_examples:
            return best - step
    raise ArithmeticError(
        f"The default model did not converge in {MAX_ITERATIONS} passes"
    )


def _pack_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise inputs and labels as small binary matrices, so scans avoid per-value conversion."""
    for batch in filter(len, batches):
        rows = np.column_stack(
            [to_matrix(batch["inputs"]), to_numpy(batch["has_default"])]
        )
        blocks = np.split(rows, range(SMES_PER_BLOCK, len(rows), SMES_PER_BLOCK))
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _sum_block_loss_terms(
    batch: pa.RecordBatch, coefficients: np.ndarray
) -> np.ndarray:
    return sum(
        _loss_terms(blocks, coefficients) for blocks in chunks(batch, BLOCKS_PER_BATCH)
    )


def _loss_terms(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    """Return the batch's log loss, gradient and flattened Hessian as one vector."""
    rows = np.frombuffer(b"".join(to_numpy(batch["block"]))).reshape(
        -1, len(coefficients) + 1
    )
    inputs, labels = rows[:, :-1], rows[:, -1]
    logits = inputs @ coefficients
    probs = sigmoid(logits)
    gradient = (probs - labels) @ inputs
    hessian = inputs.T * (probs * (1 - probs)) @ inputs
    return np.concatenate(
        [[cross_entropy(logits, labels).sum()], gradient, hessian.ravel()]
    )
