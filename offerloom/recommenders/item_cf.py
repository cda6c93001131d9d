"""Item-based collaborative filtering: predict ratings from the products an SME already holds."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from offerloom.functions.arrays import Batch, SparseRows
from offerloom.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    SCORE_DECIMALS,
    clip_rating,
    null_to_zero,
)
from offerloom.operators.baskets import (
    explode_basket,
    compute_co_occurrence,
    mean_rating,
)
from offerloom.operators.catalogue import densify_product_pairs
from offerloom.operators.joins import join_lookup
from offerloom.operators.ranking import top_n_per_key, with_global_position
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.operators.scoring import Scorer, rank_products
from offerloom.runtime import materialise, repartition_for_compute

PRODUCT_PAIR_KEYS = ["product_id", "other_product_id"]


def compute_product_similarities(
    baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute adjusted cosine similarity for co-occurring products; other pairs are implicitly 0.

    Ratings are centred on each SME's mean, and a product's norm is computed over all its raters.
    """
    centred_ratings = transform("ratings", lambda rating: rating - col("mean"))
    co_occurrence = compute_co_occurrence(
        baskets.withColumn("mean", mean_rating()), centred_ratings, group_cols
    )
    is_diagonal = col("product_id") == col("other_product_id")
    norm, other_norm = (
        sqrt(
            F.max(when(is_diagonal, col("dot"))).over(
                Window.partitionBy(*group_cols, key)
            )
        )
        for key in PRODUCT_PAIR_KEYS
    )
    cosine = F.round(null_to_zero(try_divide("dot", norm * other_norm)), SCORE_DECIMALS)
    similarity = when(is_diagonal, 1.0).otherwise(cosine)
    return co_occurrence.select(
        *group_cols, *PRODUCT_PAIR_KEYS, similarity.alias("similarity"), "n_both"
    )


def build_similarity_matrix(similarities: DataFrame, products: DataFrame) -> DataFrame:
    """Return similarities for all pairs of ``products``; the diagonal is 1 even if unrated."""
    is_diagonal = col("product_id") == col("other_product_id")
    similarity = when(is_diagonal, 1.0).otherwise(col("similarity"))
    return densify_product_pairs(products, similarities).withColumn(
        "similarity", similarity
    )


def find_product_associations(
    similarities: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Return each product's ``n`` most similar products and their co-adoption rates.

    The rate is the fraction of the product's holders that also hold the other product. Pairs that
    never co-occur tie at 0, with ties broken by lowest id. For a product with m existing pairs, the
    n + m + 1 lowest ids are enough to supply ``n`` such pairs, so only those are added as padding.
    """
    is_diagonal = col("product_id") == col("other_product_id")
    n_holders = F.max(when(is_diagonal, col("n_both"))).over(
        Window.partitionBy("product_id")
    )
    co_adoption_rate = null_to_zero(try_divide("n_both", n_holders)).alias(
        "co_adoption_rate"
    )
    pairs = materialise(
        similarities.select(*PRODUCT_PAIR_KEYS, "similarity", co_adoption_rate)
    )
    indexed_products = with_global_position(
        products.toDF("other_product_id"), ["other_product_id"]
    )
    pair_counts = products.join(
        pairs.groupBy("product_id").count(), "product_id", "left"
    )
    position = explode(sequence(lit(0), n + null_to_zero("count"))).alias("position")
    padding_positions = pair_counts.select("product_id", position)
    padding_pairs = join_lookup(
        padding_positions, indexed_products, ["position"], "product_id"
    )
    candidates = (
        pairs.join(padding_pairs, PRODUCT_PAIR_KEYS, "full")
        .filter(~is_diagonal)
        .fillna(0.0)
    )
    return top_n_per_key(
        candidates, ["product_id"], [desc("similarity"), "other_product_id"], n
    ).select("product_id", "rank", "other_product_id", "similarity", "co_adoption_rate")


def recommend(
    baskets: DataFrame,
    similarities: DataFrame,
    n_neighbours: int,
    n: int | None,
    group_col: str | None = None,
) -> DataFrame:
    """Return the top ``n`` new products for each basket.

    A product's score is the similarity-weighted mean rating of the ``n_neighbours`` most similar
    products in the basket. Products for which all of these similarities are 0 are excluded.
    """
    return rank_products(
        baskets, *scoring(similarities, n_neighbours, group_col), n, group_col
    )


def scoring(
    similarities: DataFrame, n_neighbours: int, group_col: str | None = None
) -> tuple[DataFrame, Scorer]:
    """Return each product's related ``products`` and their ``weights``, plus a basket scorer."""
    related = collect_list(struct("other_product_id", "similarity"))
    products = (
        similarities.filter(col("similarity") != 0)
        .groupBy(*([group_col] if group_col else []), "product_id")
        .agg(
            related["other_product_id"].alias("products"),
            related["similarity"].alias("weights"),
        )
    )
    return materialise(products), partial(_score_page, n_neighbours=n_neighbours)


def predict_ratings(
    pairs: DataFrame, baskets: DataFrame, similarities: DataFrame, n_neighbours: int
) -> DataFrame:
    """Compute the same ``score`` as ``recommend`` for the given SME-product pairs."""
    weight = col("similarity")
    score = try_divide(F.sum(weight * col("rating")), F.sum(F.abs(weight)))
    neighbours = _find_nearest_held_products(pairs, baskets, similarities, n_neighbours)
    return neighbours.groupBy(PAIR_KEYS).agg(clip_rating(score).alias("score")).dropna()


def explain(
    pairs: DataFrame, baskets: DataFrame, similarities: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` most similar held products and an explanation for each recommended pair."""
    nearest_products = sort_array(collect_list(struct("rank", "other_product_id")))
    explanation = format_string(
        "Because you adopted products [%s], we recommend product %d.",
        array_join(col("drivers").cast("array<string>"), ", "),
        "product_id",
    )
    return (
        _find_nearest_held_products(pairs, baskets, similarities, n)
        .groupBy(PAIR_KEYS)
        .agg(
            nearest_products["other_product_id"].alias("drivers"),
            F.max("similarity").alias("top_similarity"),
        )
        .withColumn("explanation", explanation)
    )


def _find_nearest_held_products(
    pairs: DataFrame, baskets: DataFrame, similarities: DataFrame, n: int
) -> DataFrame:
    held_products = repartition_for_compute(pairs.select(PAIR_KEYS), "sme_id").join(
        baskets, "sme_id"
    )
    held_products = held_products.select(*PAIR_KEYS, explode_basket("other_product_id"))
    candidates = join_lookup(
        held_products, similarities, PRODUCT_PAIR_KEYS, "sme_id", "left"
    )
    candidates = candidates.fillna(0.0, "similarity")
    return top_n_per_key(
        candidates, PAIR_KEYS, [desc("similarity"), "other_product_id"], n
    )


def _score_page(smes: Batch, page: pa.Table, n_neighbours: int) -> np.ndarray:
    baskets = SparseRows.of(smes)
    held_ids, inverse_indices = np.unique(baskets.products, return_inverse=True)
    similarity = np.ascontiguousarray(SparseRows.of(page, "weights").dense(held_ids).T)
    scores = np.empty((len(baskets), page.num_rows))
    for row_indices, entry_indices in baskets.by_size():
        weights = similarity[inverse_indices[entry_indices]]
        ratings = baskets.values[entry_indices][:, :, None]
        if entry_indices.shape[1] > n_neighbours:
            # Baskets are sorted by product, so a stable sort breaks ties by lowest id.
            top_indices = np.argsort(-weights, axis=1, kind="stable")[:, :n_neighbours]
            weights = np.take_along_axis(weights, top_indices, axis=1)
            ratings = np.take_along_axis(ratings, top_indices, axis=1)
        total_weight = np.abs(weights).sum(axis=1)
        scores[row_indices] = (weights * ratings).sum(axis=1) / np.where(
            total_weight > 0, total_weight, np.nan
        )
    return np.clip(scores, MIN_RATING, MAX_RATING)
