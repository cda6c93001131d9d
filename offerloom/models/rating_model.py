"""Shared representation of the baseline, latent-factor (SVD) and non-negative (NMF) models."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, struct

from offerloom.functions.arrays import Batch, to_matrix, to_numpy
from offerloom.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    SCORE_DECIMALS,
    clip_rating,
    dot,
    lookup,
    null_to_zero,
)
from offerloom.operators.joins import join_lookup, bloom_prefilter
from offerloom.operators.scoring import Scorer, rank_products
from offerloom.runtime import run_concurrently
from offerloom.sources.store import Store

BASELINE, SVD, NMF = "baseline", "svd", "nmf"


def ensure_fold_column(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column set to 0 if ``df`` does not already have one."""
    return df if "fold" in df.columns else df.withColumn("fold", lit(0))


def prefilter_smes_by_pairs(smes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Bloom-filter ``smes`` to the (fold, SME) keys in ``pairs``; false positives may remain."""
    keys = [col("fold").cast("int"), col("sme_id").cast("string")]
    return bloom_prefilter(smes, ensure_fold_column(pairs), keys)


def fold_mean_rating(means: dict[int, float]) -> Column:
    """Return the mean training rating of each row's fold, or null for a fold without ratings."""
    return lookup(col("fold"), means) if means else lit(None).cast("double")


def empty_factors_column() -> Column:
    """Return an empty ``factors`` column for models without latent factors."""
    return array().cast("array<double>").alias("factors")


@dataclass(frozen=True)
class RatingModel:
    """A mean rating plus ``n_ratings``, ``bias`` and ``factors`` for each SME and each product.

    The prediction is the mean plus both biases plus the dot product of the factors, with unknown
    terms treated as 0. NMF uses only the dot product, falling back to the mean if the SME or
    product is unknown. One instance holds a separate model for each ``fold``, so that all
    cross-validation folds are fitted in the same passes over the data.
    """

    algorithm: str
    means: dict[int, float]
    smes: DataFrame
    products: DataFrame

    @classmethod
    def load(cls, store: Store) -> "RatingModel":
        algorithm, means = store.read("model").first()
        return cls(
            algorithm,
            means,
            store.read("sme_parameters"),
            store.read("product_parameters"),
        )

    def save(self, store: Store) -> "RatingModel":
        """Save the model and return an instance backed by the stored tables."""
        smes, products = run_concurrently(
            lambda: store.write("sme_parameters", self.smes),
            lambda: store.write("product_parameters", self.products),
        )
        metadata = [(self.algorithm, self.means)]
        store.write_rows("model", metadata, "algorithm string, means map<int, double>")
        return RatingModel(self.algorithm, self.means, smes, products)

    def compact(self) -> "RatingModel":
        """Return an equivalent model that uses the least storage in the registry."""
        return self

    def narrowed_to(self, pairs: DataFrame) -> "RatingModel":
        """Prune most SMEs not in ``pairs`` to reduce shuffle; ``pairs`` keep the same predictions."""
        return replace(self, smes=prefilter_smes_by_pairs(self.smes, pairs))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``prediction`` on the rating scale, ``sme_known`` and ``product_known``."""
        parameters = struct("bias", "factors")
        mean = fold_mean_rating(self.means)
        products = self.products.select(
            "fold", "product_id", parameters.alias("product")
        )
        smes, affinity = self._sme_side()
        if self.algorithm == NMF:
            estimate = coalesce(affinity, mean)
        else:
            estimate = (
                mean
                + null_to_zero("sme.bias")
                + null_to_zero("product.bias")
                + null_to_zero(affinity)
            )
        with_smes = ensure_fold_column(pairs).join(smes, ["fold", "sme_id"], "left")
        return join_lookup(
            with_smes, products, ["fold", "product_id"], "sme_id", "left"
        ).select(
            *pairs.columns,
            clip_rating(estimate).alias("prediction"),
            isnotnull("sme").alias("sme_known"),
            isnotnull("product").alias("product_known"),
        )

    def _sme_side(self) -> tuple[DataFrame, Column]:
        """Return SMEs as ``sme`` structs with a ``bias``, and the SME-product affinity expression."""
        smes = self.smes.select(
            "fold", "sme_id", struct("bias", "factors").alias("sme")
        )
        return smes, dot("sme.factors", "product.factors")

    def recommend(
        self, candidates: DataFrame, n: int | None, baskets: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``n`` candidate products by predicted rating for each SME in fold 0.

        If ``baskets`` is given, score only its SMEs and exclude products they already hold.
        """
        smes, products, scorer = self.scoring(candidates)
        target_smes = smes if baskets is None else smes.join(baskets, "sme_id")
        return rank_products(target_smes, products, scorer, n)

    def scoring(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame, Scorer]:
        """Return the SME parameters, candidate product parameters and scorer for fold 0."""
        smes = self.smes.filter(col("fold") == 0).select("sme_id", "bias", "factors")
        known_products = self.products.filter(col("fold") == 0).select(
            "product_id", "bias", "factors"
        )
        products = (
            candidates.select("product_id")
            .join(known_products, "product_id", "left")
            .fillna(0.0)
        )
        scorer = partial(
            _predict_page, mean=self.means.get(0), is_biased=self.algorithm != NMF
        )
        return smes, products, scorer

    def entities(self) -> DataFrame:
        """Return the union of the SME and product parameters, labelled by ``kind``."""

        def to_entity_rows(parameters: DataFrame, kind: str) -> DataFrame:
            entity_id = col(f"{kind}_id").cast("string").alias("entity_id")
            return parameters.select(
                lit(kind).alias("kind"), entity_id, "n_ratings", "bias", "factors"
            )

        return to_entity_rows(self.smes, "sme").unionByName(
            to_entity_rows(self.products, "product")
        )


def _predict_page(
    smes: Batch, page: pa.Table, mean: float, is_biased: bool
) -> np.ndarray:
    scores = mean + to_numpy(smes["bias"])[:, None] + to_numpy(page["bias"])
    has_factors = to_numpy(page["factors"].is_valid())
    if has_factors.any():
        affinity = to_matrix(smes["factors"]) @ to_matrix(page["factors"].drop_null()).T
        scores[:, has_factors] = (
            scores[:, has_factors] + affinity if is_biased else affinity
        )
    return np.clip(scores, MIN_RATING, MAX_RATING).round(SCORE_DECIMALS)
