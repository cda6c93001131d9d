"""Latent-factor rating models, fitted by alternating least squares (Zhou et al., 2008).

MLlib's ALS would send all ratings of a popular product to one task, causing skew. Here each shard
solves for its own SMEs and emits only its partial sums of the products' normal equations. If those
are small, they are summed as one array and an iteration needs no shuffle; otherwise they are
aggregated and solved in DataFrames. Both paths use the same initialisation, updates and stopping
criterion, so they produce the same model.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, isnotnull, lit, struct, when

from offerloom.functions.arrays import (
    Batch,
    SparseRows,
    seeded_normal_by_id,
    matrix_to_list_array,
    to_matrix,
    to_numpy,
)
from offerloom.functions.hashing import hash_bucket
from offerloom.models.biases import fit_product_biases, compute_residual_baskets
from offerloom.models.rating_model import NMF, SVD, RatingModel, prefilter_smes_by_pairs
from offerloom.models.training_set import TrainingSet
from offerloom.operators.joins import salted_join
from offerloom.operators.totals import FAN_IN, sum_of_batches
from offerloom.runtime import materialise, repartition_for_compute
from offerloom.settings import BiasSettings, FactorSettings
from offerloom.sources.store import Store

SHARD_RATINGS = 100_000
SOLVE_BATCH_SIZE = 200
MULTIPLICATIVE_STEPS = 20

_PRODUCT_KEYS = ["fold", "product_id"]
_SME_SCHEMA = (
    "fold int, sme_id string, bias double, n_ratings bigint, factors array<double>"
)
_PARTIAL_MOMENTS_SCHEMA = "fold int, product_id bigint, shard int, root binary"
_PRODUCT_FACTORS_SCHEMA = (
    "fold int, product_id bigint, n_ratings bigint, factors array<double>, loss double"
)


def fit_svd(
    ratings: DataFrame | TrainingSet,
    bias_settings: BiasSettings,
    settings: FactorSettings,
) -> RatingModel:
    """Fit the baseline, then fit latent factors to its residuals."""
    data = TrainingSet.of(ratings)
    biases = fit_product_biases(data, bias_settings)
    residuals = materialise(compute_residual_baskets(data, biases, bias_settings))
    model = _factorise(data, residuals, settings, SVD)
    return replace(
        model, products=model.products.join(biases.drop("n_ratings"), _PRODUCT_KEYS)
    )


def fit_nmf(ratings: DataFrame | TrainingSet, settings: FactorSettings) -> RatingModel:
    """Fit non-negative factors to the raw ratings, without biases."""
    data = TrainingSet.of(ratings)
    zero_bias = lit(0.0).alias("bias")
    model = _factorise(data, data.baskets.select("*", zero_bias), settings, NMF)
    return replace(model, products=model.products.select("*", zero_bias))


def load_rating_model(store: Store) -> RatingModel:
    """Load a saved model, recomputing the SME factors if it was saved in ``compact`` form."""
    saved = RatingModel.load(store)
    if "factors" in saved.smes.columns:
        return saved
    (regularisation,) = store.read("solver").first()
    side = _ProductSide.of(
        saved.products.toArrow(), regularisation, saved.algorithm == NMF
    )
    smes = saved.smes.mapInArrow(side.sme_rows, _SME_SCHEMA)
    return _CompactModel(
        saved.algorithm, saved.means, smes, saved.products, saved.smes, side
    )


@dataclass(frozen=True)
class _ProductSide:
    """Product state sent to each shard. ``factors`` has one row per fold and product."""

    product_ids: np.ndarray
    factors: np.ndarray
    regularisation: float
    nonnegative: bool

    @classmethod
    def of(
        cls, products: pa.Table, regularisation: float, nonnegative: bool
    ) -> "_ProductSide":
        """Build an instance from a table of ``fold``, ``product_id`` and ``factors``."""
        product_ids, product_indices = np.unique(
            to_numpy(products["product_id"]), return_inverse=True
        )
        factor_indices = to_numpy(products["fold"]) * len(product_ids) + product_indices
        known_factors = to_matrix(products["factors"])
        factors = np.zeros((factor_indices.max() + 1, known_factors.shape[1]))
        factors[factor_indices] = known_factors
        return cls(product_ids, factors, regularisation, nonnegative)

    def solve(
        self, gram: np.ndarray, rhs: np.ndarray, n_ratings: np.ndarray
    ) -> np.ndarray:
        """Solve a batch of normal equations, each regularised in proportion to its rating count."""
        ridge = self.regularisation * np.maximum(n_ratings, 1).reshape(-1, 1, 1)
        lhs = gram + ridge * np.eye(gram.shape[1])
        rhs = rhs[..., None]
        if not self.nonnegative:
            return np.linalg.solve(lhs, rhs)[..., 0]
        # Multiplicative updates (Lee and Seung, 2001) reduce the loss and preserve non-negativity.
        solution = np.ones_like(rhs)
        for _ in range(MULTIPLICATIVE_STEPS):
            solution *= rhs / np.maximum(lhs @ solution, 1e-12)
        return solution[..., 0]

    def solve_short(
        self, product_factors: np.ndarray, ratings: np.ndarray
    ) -> np.ndarray:
        """Run the multiplicative updates of ``solve`` on short baskets without a Gram matrix."""
        product_factors = np.ascontiguousarray(product_factors.transpose(1, 2, 0))
        rhs = np.ascontiguousarray(np.einsum("pfr,rp->fr", product_factors, ratings))
        solution = np.ones_like(rhs)
        ridge = self.regularisation * len(product_factors)
        for _ in range(MULTIPLICATIVE_STEPS):
            denominator = np.einsum(
                "pfr,pr->fr",
                product_factors,
                np.einsum("pfr,fr->pr", product_factors, solution),
            )
            denominator += ridge * solution
            solution *= np.divide(
                rhs, np.maximum(denominator, 1e-12, out=denominator), out=denominator
            )
        return solution.T

    def fit_smes(self, batch: Batch) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        """Return the baskets, each rating's index into ``factors``, and the fitted SME factors."""
        baskets = SparseRows.of(batch)
        fold_offsets = to_numpy(batch["fold"]).astype(np.int64) * len(self.product_ids)
        factor_indices = fold_offsets[baskets.owners] + np.searchsorted(
            self.product_ids, baskets.products
        )
        sme_factors = np.empty((len(baskets), self.factors.shape[1]))
        for rows, entries in baskets.by_size():
            product_factors = self.factors[factor_indices[entries]]
            ratings = baskets.values[entries]
            _, basket_size, n_factors = product_factors.shape
            if basket_size < n_factors and not self.nonnegative:
                # For a short basket, the dual form gives the same solution from a smaller system.
                dual_weights = self.solve(
                    product_factors @ product_factors.mT, ratings, np.array(basket_size)
                )
                sme_factors[rows] = np.einsum(
                    "rp,rpf->rf", dual_weights, product_factors
                )
            elif 2 * basket_size < n_factors:
                sme_factors[rows] = self.solve_short(product_factors, ratings)
            else:
                rhs = np.einsum("rp,rpf->rf", ratings, product_factors)
                sme_factors[rows] = self.solve(
                    product_factors.mT @ product_factors, rhs, np.array(basket_size)
                )
        return baskets, factor_indices, sme_factors

    def affinities(self, smes: Batch, product_ids: pa.Array) -> np.ndarray:
        """Return the dot product of the SME and product factors for each row.

        Every product must be known. Consecutive rows with the same fold and SME are solved once.
        """
        folds = to_numpy(smes["fold"])
        sme_codes = to_numpy(smes["sme_id"].dictionary_encode().indices)
        is_first = np.diff([folds, sme_codes], prepend=-1).any(axis=0)
        *_, sme_factors = self.fit_smes(smes.filter(is_first))
        product_indices = np.searchsorted(self.product_ids, to_numpy(product_ids))
        product_factors = self.factors[folds * len(self.product_ids) + product_indices]
        return np.einsum(
            "rf,rf->r", sme_factors[np.cumsum(is_first) - 1], product_factors
        )

    def evidence(self, batch: Batch) -> Iterator[tuple[int, np.ndarray]]:
        """Return each rated product's index into ``factors`` and its augmented design matrix.

        The matrix has one (SME factors, rating, 1) row per rating.
        """
        baskets, factor_indices, sme_factors = self.fit_smes(batch)
        order = np.argsort(factor_indices, kind="stable")
        rows = np.column_stack([sme_factors, np.ones((len(sme_factors), 2))]).take(
            baskets.owners[order], 0
        )
        rows[:, -2] = baskets.values[order]
        rated_indices, starts = np.unique(factor_indices[order], return_index=True)
        return zip(rated_indices, np.split(rows, starts[1:]))

    def product_moments(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the Gram matrix of each product's ``evidence`` rows."""
        width = self.factors.shape[1] + 2
        moments = np.zeros((len(self.factors), width, width))
        for factor_index, matrix in self.evidence(batch):
            moments[factor_index] = matrix.T @ matrix
        return moments

    def stepped(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each product's new factors and its regularised squared error before the update."""
        n_ratings = moments[:, -1, -1]
        augmented_factors = np.column_stack([self.factors, -np.ones(len(self.factors))])
        squared_errors = np.einsum(
            "pi,pij,pj->p", augmented_factors, moments[:, :-1, :-1], augmented_factors
        )
        sme_squared_norms = np.einsum("pii->p", moments[:, :-2, :-2])
        product_squared_norms = n_ratings * (self.factors**2).sum(axis=1)
        new_factors = self.solve(moments[:, :-2, :-2], moments[:, :-2, -2], n_ratings)
        return new_factors, squared_errors + self.regularisation * (
            sme_squared_norms + product_squared_norms
        )

    def sme_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets, _, sme_factors = self.fit_smes(batch)
            passthrough_columns = {
                name: batch[name] for name in ("fold", "sme_id", "bias")
            }
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "n_ratings": baskets.sizes,
                    "factors": matrix_to_list_array(sme_factors),
                }
            )


@dataclass(frozen=True)
class _BasketBackedModel(RatingModel):
    """A model that retains the ``baskets`` from which its SME factors are computed.

    A basket is far smaller than its factors, so pairs are joined to the baskets and the factors
    are solved after the join.
    """

    baskets: DataFrame
    side: _ProductSide

    def compact(self) -> RatingModel:
        return _CompactModel(**vars(self))

    def narrowed_to(self, pairs: DataFrame) -> RatingModel:
        return self

    def _sme_side(self) -> tuple[DataFrame, Column]:
        side = self.side

        @arrow_udf("double")
        def affinity(smes: pa.Array, product_ids: pa.Array) -> pa.Array:
            is_known = to_numpy(smes.is_valid()) & to_numpy(product_ids.is_valid())
            affinities = np.zeros(len(smes))
            if is_known.any():
                known_smes = pa.RecordBatch.from_struct_array(smes.filter(is_known))
                affinities[is_known] = side.affinities(
                    known_smes, product_ids.filter(is_known)
                )
            return pa.array(affinities, mask=~is_known)

        sme = struct("fold", "sme_id", "bias", "products", "ratings").alias("sme")
        product_id = when(isnotnull("product"), col("product_id").cast("long"))
        return self.baskets.select("fold", "sme_id", sme), affinity("sme", product_id)


class _CompactModel(_BasketBackedModel):
    """A model that saves its ``baskets`` instead of SME factors, which are recomputed on load."""

    def save(self, store: Store) -> RatingModel:
        store.write_rows(
            "solver", [(self.side.regularisation,)], "regularisation double"
        )
        RatingModel(self.algorithm, self.means, self.baskets, self.products).save(store)
        return load_rating_model(store)

    def narrowed_to(self, pairs: DataFrame) -> RatingModel:
        baskets = prefilter_smes_by_pairs(self.baskets, pairs)
        smes = baskets.mapInArrow(self.side.sme_rows, _SME_SCHEMA)
        return replace(self, smes=smes, baskets=baskets)


class _Iteration(NamedTuple):
    """The loss before an iteration, and a function returning the updated SME and product tables.

    ``side`` is set only when all product factors fit in one in-memory array.
    """

    loss: float
    tables: Callable[[], tuple[DataFrame, DataFrame]]
    side: _ProductSide | None = None


def _factorise(
    data: TrainingSet, baskets: DataFrame, settings: FactorSettings, algorithm: str
) -> RatingModel:
    """Fit factors to materialised ``baskets``. SMEs keep their ``bias``; products have none yet."""
    fits_in_memory = data.can_share((settings.n_factors + 2) ** 2)
    iterate = _iterate_in_memory if fits_in_memory else _iterate_distributed
    iterations = iterate(data, baskets, settings, nonnegative=algorithm == NMF)
    previous_loss = math.inf
    for iteration in islice(iterations, settings.max_passes):
        if iteration.loss >= (1 - settings.tolerance) * previous_loss:
            break
        previous_loss = iteration.loss
    model_args = (algorithm, data.means, *iteration.tables())
    return (
        _BasketBackedModel(*model_args, baskets, iteration.side)
        if iteration.side
        else RatingModel(*model_args)
    )


def _start(
    product_ids: np.ndarray, settings: FactorSettings, nonnegative: bool
) -> np.ndarray:
    factors = (
        seeded_normal_by_id(product_ids, settings.seed, settings.n_factors)
        * settings.n_factors**-0.5
    )
    return np.abs(factors) if nonnegative else factors


def _iterate_in_memory(
    data: TrainingSet, baskets: DataFrame, settings: FactorSettings, nonnegative: bool
) -> Iterator[_Iteration]:
    def build_tables() -> tuple[DataFrame, DataFrame]:
        products = data.product_table(
            moments[:, -1, -1], factors=matrix_to_list_array(side.factors)
        )
        return baskets.mapInArrow(side.sme_rows, _SME_SCHEMA), products

    width = settings.n_factors + 2
    initial_factors = np.tile(
        _start(data.product_ids, settings, nonnegative), (data.shape[0], 1)
    )
    side = _ProductSide(
        data.product_ids, initial_factors, settings.regularisation, nonnegative
    )
    pruned_baskets = baskets.drop("sme_id", "bias")
    while True:
        moments = sum_of_batches(pruned_baskets, data.n_shards, side.product_moments)
        moments = moments.reshape(-1, width, width)
        new_factors, losses = side.stepped(moments)
        side = replace(side, factors=new_factors)
        yield _Iteration(losses.sum(), build_tables, side)


def _iterate_distributed(
    data: TrainingSet, baskets: DataFrame, settings: FactorSettings, nonnegative: bool
) -> Iterator[_Iteration]:
    """Yield ALS iterations, keeping the product factors in a DataFrame.

    Each shard receives only the products it needs and returns a matrix square ``root`` of each
    product's moments.
    """

    def build_product_side(shard_products: pa.Table) -> _ProductSide:
        return _ProductSide.of(shard_products, settings.regularisation, nonnegative)

    def compute_partials(shard: pa.Table, shard_products: pa.Table) -> pa.Table:
        side = build_product_side(shard_products)
        factor_indices, rows = zip(*side.evidence(shard))
        folds, product_indices = np.divmod(factor_indices, len(side.product_ids))
        keys = pa.table(
            [folds.astype(np.int32), side.product_ids[product_indices]], _PRODUCT_KEYS
        )
        return _to_partial_moments(keys, shard["shard"][0], rows)

    def fit_smes(shard: pa.Table, shard_products: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            build_product_side(shard_products).sme_rows(shard.to_batches())
        )

    def solve_products(partials: pa.Table, previous_products: pa.Table) -> pa.Table:
        keys, rows = _stack_partial_moments(partials, settings.n_factors + 2)
        moments = np.array([matrix.T @ matrix for matrix in rows])
        factors = to_matrix(_sort_by_product(previous_products)["factors"])
        side = _ProductSide(
            keys["product_id"], factors, settings.regularisation, nonnegative
        )
        new_factors, losses = side.stepped(moments)
        columns = [
            np.rint(moments[:, -1, -1]).astype(np.int64),
            matrix_to_list_array(new_factors),
            losses,
        ]
        return pa.table(
            [*keys.columns, *columns], [*_PRODUCT_KEYS, "n_ratings", "factors", "loss"]
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        keys, rows = _stack_partial_moments(partials, settings.n_factors + 2)
        return _to_partial_moments(keys, partials["shard"][0], rows)

    @arrow_udf("array<double>")
    def init_factors(product_ids: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            _start(to_numpy(product_ids), settings, nonnegative)
        )

    def apply_per_shard(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        shard_products = salted_join(
            shard_keys,
            products.select(*_PRODUCT_KEYS, "factors"),
            _PRODUCT_KEYS,
            "shard",
        )
        cogrouped = _repartition_and_group(shards, "shard").cogroup(
            _repartition_and_group(shard_products, "shard")
        )
        return cogrouped.applyInArrow(func, schema)

    n_shards = data.ratings.count() // SHARD_RATINGS + 1
    shards = baskets.withColumn("shard", hash_bucket("sme_id", n_shards))
    shard_keys = shards.select("shard", "fold", explode("products").alias("product_id"))
    shard_keys = materialise(shard_keys.distinct())
    products = (
        shard_keys.select(_PRODUCT_KEYS)
        .distinct()
        .withColumn("factors", init_factors("product_id"))
    )
    bucket = hash_bucket("product_id", products.count() // SOLVE_BATCH_SIZE + 1).alias(
        "page"
    )
    while True:
        partials, n_partials = (
            apply_per_shard(compute_partials, _PARTIAL_MOMENTS_SCHEMA),
            n_shards,
        )
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            resharded = partials.select("*", bucket).withColumn(
                "shard", col("shard") % n_partials
            )
            partials = _repartition_and_group(resharded, "page", "shard").applyInArrow(
                merge_partials, _PARTIAL_MOMENTS_SCHEMA
            )
        partial_groups, product_groups = [
            _repartition_and_group(df.select("*", bucket), "page")
            for df in (partials, products)
        ]
        products = materialise(
            partial_groups.cogroup(product_groups).applyInArrow(
                solve_products, _PRODUCT_FACTORS_SCHEMA
            )
        )
        (loss,) = products.agg(F.sum("loss")).first()
        yield _Iteration(
            loss or 0.0,
            lambda: (apply_per_shard(fit_smes, _SME_SCHEMA), products.drop("loss")),
        )


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    # toDF assigns new attribute IDs, avoiding ambiguity when both cogroup sides share a source.
    return repartition_for_compute(rows.toDF(*rows.columns), *keys).groupBy(*keys)


def _sort_by_product(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in _PRODUCT_KEYS])


def _to_partial_moments(
    keys: pa.Table, shard: pa.Scalar, rows: Iterable[np.ndarray]
) -> pa.Table:
    """Serialise each matrix, reducing a tall one to its QR factor R, which has the same moments."""
    roots = [
        np.linalg.qr(matrix, "r") if len(matrix) > matrix.shape[1] else matrix
        for matrix in rows
    ]
    partials = keys.append_column("shard", pa.repeat(shard, keys.num_rows))
    return partials.append_column("root", pa.array([root.tobytes() for root in roots]))


def _stack_partial_moments(
    partials: pa.Table, width: int
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the sorted distinct product keys and each key's roots stacked into one matrix."""
    partials = _sort_by_product(partials)
    _, starts = np.unique(
        np.column_stack(partials.select(_PRODUCT_KEYS).columns), True, axis=0
    )
    roots = np.split(to_numpy(partials["root"]), starts[1:])
    rows = [
        np.frombuffer(b"".join(product_roots)).reshape(-1, width)
        for product_roots in roots
    ]
    return partials.select(_PRODUCT_KEYS).take(starts), rows
