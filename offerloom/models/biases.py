"""The baseline rating model: a mean plus a damped bias for each SME and each product.

Each iteration sets every product's bias to the damped mean of its residuals after subtracting the
SME biases, then updates every SME's bias the same way (Koren, 2010).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, transform

from offerloom.functions.arrays import (
    SparseRows,
    search_sorted_ids,
    to_list_array,
    to_numpy,
)
from offerloom.functions.numeric import total
from offerloom.models.rating_model import (
    BASELINE,
    RatingModel,
    fold_mean_rating,
    empty_factors_column,
)
from offerloom.models.training_set import TrainingSet
from offerloom.operators.baskets import baskets_of
from offerloom.operators.joins import join_lookup
from offerloom.operators.totals import sum_of_batches
from offerloom.runtime import materialise
from offerloom.settings import BiasSettings


def fit_baseline(
    ratings: DataFrame | TrainingSet, settings: BiasSettings
) -> RatingModel:
    """Fit the baseline, once per ``fold`` if the ratings have that column."""
    data = TrainingSet.of(ratings)
    products = fit_product_biases(data, settings)
    if _has_few_products(data):
        baskets = compute_residual_baskets(data, products, settings)
        n_ratings = size("ratings")
        smes = baskets.select(
            "fold", "sme_id", n_ratings.cast("long").alias("n_ratings"), "bias"
        )
    else:
        smes = _damped_means(
            _subtract_baseline(data, products), "sme_id", settings.sme_damping
        )
    return RatingModel(
        BASELINE,
        data.means,
        smes.select("*", empty_factors_column()),
        products.select("*", empty_factors_column()),
    )


def fit_product_biases(data: TrainingSet, settings: BiasSettings) -> DataFrame:
    """Return each product's ``n_ratings`` and ``bias`` after the final iteration."""
    if _has_few_products(data):
        return _product_biases_in_one_scan(data, settings)
    return _product_biases_by_joins(data, settings)


def compute_residual_baskets(
    data: TrainingSet, products: DataFrame, settings: BiasSettings
) -> DataFrame:
    """Return baskets with the SME's ``bias`` and ratings replaced by their baseline residuals."""
    if _has_few_products(data):
        return _residuals_without_shuffle(data, products, settings.sme_damping)
    bias = total("ratings") / (settings.sme_damping + size("ratings"))
    return (
        baskets_of(_subtract_baseline(data, products), ["fold"], data.n_shards)
        .withColumn("bias", bias)
        .withColumn(
            "ratings", transform("ratings", lambda rating: rating - col("bias"))
        )
    )


def _has_few_products(data: TrainingSet) -> bool:
    return data.can_share(1) and data.can_share(len(data.product_ids) + 3)


def _residuals_without_shuffle(
    data: TrainingSet, products: DataFrame, damping: float
) -> DataFrame:
    """Compute residual baskets without a shuffle, when the product biases fit in every task."""
    product_ids = data.product_ids
    biases = np.zeros(data.shape)
    folds, ids, values = map(
        to_numpy, products.select("fold", "product_id", "bias").toArrow()
    )
    biases[folds, np.searchsorted(product_ids, ids)] = values
    means = np.array([data.means.get(fold, 0.0) for fold in range(len(biases))])

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets = SparseRows.of(batch)
            product_indices, is_known = search_sorted_ids(product_ids, baskets.products)
            baskets = baskets.only(is_known)
            rating_folds = to_numpy(batch["fold"])[baskets.owners]
            residuals = (
                baskets.values
                - means[rating_folds]
                - biases[rating_folds, product_indices[is_known]]
            )
            divisors = damping + np.maximum(baskets.sizes, 1)
            sme_biases = np.bincount(baskets.owners, residuals, len(baskets)) / divisors
            yield pa.record_batch(
                {
                    "sme_id": batch["sme_id"],
                    "fold": batch["fold"],
                    "products": to_list_array(
                        baskets.sizes, baskets.products.astype(np.int64)
                    ),
                    "ratings": to_list_array(
                        baskets.sizes, residuals - sme_biases[baskets.owners]
                    ),
                    "bias": sme_biases,
                }
            ).filter(baskets.sizes > 0)

    return data.baskets.mapInArrow(
        compute_residuals, f"{data.baskets.schema.toDDL()}, bias double"
    )


def _subtract_baseline(data: TrainingSet, biases: DataFrame | None) -> DataFrame:
    """Subtract the fold mean and, if given, the SME or product ``biases`` from the ratings."""
    centred = data.ratings.withColumn(
        "rating", col("rating") - fold_mean_rating(data.means)
    )
    if biases is None:
        return centred
    join_keys = biases.drop("n_ratings", "bias").columns
    if "product_id" in join_keys:
        joined = join_lookup(centred, biases, join_keys, "sme_id")
    else:
        joined = centred.join(biases, join_keys)
    return joined.withColumn("rating", col("rating") - col("bias"))


def _damped_means(ratings: DataFrame, key: str, damping: float) -> DataFrame:
    return ratings.groupBy("fold", key).agg(
        count("*").alias("n_ratings"),
        (F.sum("rating") / (damping + count("*"))).alias("bias"),
    )


def _product_biases_by_joins(data: TrainingSet, settings: BiasSettings) -> DataFrame:
    """Fit product biases with two joins per iteration: slow, but scales to any product count."""
    smes = None
    for _ in range(settings.n_passes):
        product_biases = _damped_means(
            _subtract_baseline(data, smes), "product_id", settings.product_damping
        )
        products = materialise(product_biases)
        smes = _damped_means(
            _subtract_baseline(data, products), "sme_id", settings.sme_damping
        )
    return products


def _product_biases_in_one_scan(data: TrainingSet, settings: BiasSettings) -> DataFrame:
    """Fit the same biases as ``_product_biases_by_joins`` in a single scan.

    SME biases are linear in the product biases, so substituting them reduces every later iteration
    to ``b -> (centred_sums - sme_bias_sums + coupling @ b) / (damping + n)``. Each term is a sum
    over baskets: ``centred_sums`` adds up the mean-centred ratings, and ``sme_bias_sums`` is the
    part of that total explained by the SME biases.
    """
    compute_terms = partial(
        _bias_update_terms,
        product_ids=data.product_ids,
        means=data.means,
        damping=settings.sme_damping,
    )
    terms = sum_of_batches(
        data.baskets.drop("sme_id"), data.n_shards, compute_terms
    ).reshape(*data.shape, -1)
    n_ratings, centred_sums, sme_bias_sums = np.moveaxis(terms[..., :3], -1, 0)
    coupling = terms[..., 3:]
    divisor = settings.product_damping + np.maximum(n_ratings, 1)
    biases = centred_sums / divisor
    for _ in range(settings.n_passes - 1):
        biases = (
            centred_sums - sme_bias_sums + np.einsum("fij,fj->fi", coupling, biases)
        ) / divisor
    return data.product_table(n_ratings.ravel(), bias=biases.ravel())


def _bias_update_terms(
    batch: pa.RecordBatch,
    product_ids: np.ndarray,
    means: dict[int, float],
    damping: float,
) -> np.ndarray:
    terms = np.zeros((max(means) + 1, len(product_ids), len(product_ids) + 3))
    for fold, mean in means.items():
        baskets = SparseRows.of(batch.filter(to_numpy(batch["fold"]) == fold))
        indicators = baskets.with_values(np.ones(len(baskets.values))).dense(
            product_ids
        )
        centred = baskets.with_values(baskets.values - mean).dense(product_ids)
        weights = indicators.T / (damping + baskets.sizes)
        centred_sums = centred.sum(axis=0)
        sme_bias_sums = weights @ centred.sum(axis=1)
        terms[fold] = np.column_stack(
            [indicators.sum(axis=0), centred_sums, sme_bias_sums, weights @ indicators]
        )
    return terms
