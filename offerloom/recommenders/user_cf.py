"""User-based collaborative filtering: predict an SME's ratings from those of its neighbours."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
)

from offerloom.functions.arrays import SparseRows, to_list_array, to_numpy
from offerloom.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    clip_rating,
    quantise_score,
)
from offerloom.functions.text import format_fixed_point
from offerloom.llm.batches import from_binary, to_binary
from offerloom.operators.baskets import mean_rating, join_neighbour_baskets
from offerloom.operators.joins import hash_join, salted_join
from offerloom.operators.scoring import rating_rows_to_matrix, rating_maps_to_matrix
from offerloom.runtime import materialise
from offerloom.search.advice import NeighbourEvidence, merge_evidence
from offerloom.search.by_ratings import find_neighbour_evidence
from offerloom.search.matching import top_k_indices_per_row

NEUTRAL_RATING = 3.0

# ``predictions`` holds these records packed as binary, so Spark handles each list as one value.
_PREDICTION_DTYPE = np.dtype(
    [
        ("product_id", "<i8"),
        ("score", "<f8"),
        ("n_similar", "<i4"),
        ("avg_rating", "<f8"),
    ]
)
_PREDICTIONS_TYPE = (
    "array<struct<product_id bigint, score double, n_similar int, avg_rating double>>"
)
_VOTE_SCHEMA = (
    "key binary, listed array<string>, for_listed boolean, predictions binary"
)


def predict_lists(
    queries: DataFrame, baskets: DataFrame, k: int, sector_bonus: float
) -> DataFrame:
    """Predict ratings from the ``k`` nearest neighbours, as one packed list per SME.

    Equivalent to ``predict_ratings`` followed by ``collect_prediction_lists``. ``queries`` must be
    a subset of ``baskets``. Votes are aggregated once per distinct rating vector, directly from the
    search output, so there is never a row per neighbour. An SME listed among the top ``k + 1``
    matches of its own vector uses all of them, since its self-match adds no new products; any
    other SME uses the top ``k``.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for evidence in merge_evidence(batches, k + 1):
            for for_listed in (True, False):
                yield from _aggregate_votes(evidence, k, for_listed).to_batches()

    evidence_df = find_neighbour_evidence(queries, baskets, k + 1, sector_bonus)
    votes = materialise(evidence_df.mapInArrow(predict_partition, _VOTE_SCHEMA))
    joined = salted_join(
        queries.select("sme_id", "sector", "key"), votes, ["key"], "sme_id"
    )
    applies_to_sme = array_contains("listed", col("sme_id")) == col("for_listed")
    return joined.filter(applies_to_sme).select("sme_id", "sector", "predictions")


def collect_prediction_lists(scores: DataFrame) -> DataFrame:
    """Collect ``predict_ratings`` output into one row per SME, with ``predictions`` best first."""

    @arrow_udf("binary")
    def pack_predictions(lists: pa.Array) -> pa.Array:
        predictions = pa.RecordBatch.from_struct_array(pc.list_flatten(lists))
        return _packed(to_numpy(pc.list_value_length(lists)), predictions)

    sort_key = -quantise_score(col("score"))
    prediction = struct("product_id", "score", "n_similar", "avg_rating").alias(
        "prediction"
    )
    ranked = sort_array(collect_list(struct(sort_key, prediction)))
    lists = scores.groupBy("sme_id", "sector").agg(
        ranked["prediction"].alias("predictions")
    )
    return lists.withColumn("predictions", pack_predictions("predictions"))


def explode_top_predictions(prediction_lists: DataFrame, n: int | None) -> DataFrame:
    """Explode each SME's top ``n`` ``predictions`` (all if ``n`` is None) into ranked rows."""

    @arrow_udf(_PREDICTIONS_TYPE)
    def unpack_predictions(packed: pa.Array) -> pa.Array:
        sizes, records = from_binary(packed, _PREDICTION_DTYPE)
        columns = {name: records[name].copy() for name in _PREDICTION_DTYPE.names}
        return to_list_array(sizes, pa.record_batch(columns).to_struct_array())

    top_n = "predictions" if n is None else substring("predictions", 1, _n_bytes(n))
    exploded = prediction_lists.select(
        "sme_id",
        "sector",
        posexplode(unpack_predictions(top_n)).alias("place", "entry"),
    )
    metric_cols = [f"entry.{name}" for name in ("score", "n_similar", "avg_rating")]
    rank = (col("place") + 1).alias("rank")
    return exploded.select("sme_id", "entry.product_id", "sector", *metric_cols, rank)


def predictions_to_matrix(
    predictions: pa.Array | pa.ChunkedArray, page: pa.Table
) -> np.ndarray:
    """Convert packed ``predictions`` or product-to-score maps to a matrix, with NaN if missing."""
    if pa.types.is_map(predictions.type):
        return rating_maps_to_matrix(predictions, page)
    sizes, records = from_binary(predictions.fill_null(b""), _PREDICTION_DTYPE)
    return rating_rows_to_matrix(
        SparseRows(sizes, records["product_id"], records["score"]), page
    )


def predict_ratings(
    neighbours: DataFrame, baskets: DataFrame, neighbour_counts: Sequence[int] = ()
) -> DataFrame:
    """Score the products that an SME has not rated but at least one neighbour has.

    ``score`` is the SME's mean rating plus the similarity-weighted average of those neighbours'
    mean-centred ratings. ``n_similar`` counts those neighbours, ``avg_rating`` is their unweighted
    mean rating and ``sector`` is the SME's. If ``neighbour_counts`` is given, there is a separate
    prediction for each number of top-ranked neighbours, identified by ``n_neighbours``.
    """
    own_mean = coalesce(mean_rating(), lit(NEUTRAL_RATING)).alias("own_mean")
    own_baskets = baskets.select(
        "sme_id", "sector", col("products").alias("held"), own_mean
    )
    # Shuffle baskets as arrays and explode afterwards; the aggregation needs no second shuffle.
    neighbour_baskets = join_neighbour_baskets(
        neighbours, baskets, "sme_id", mean_rating().alias("their_mean")
    )
    votes = (
        hash_join(neighbour_baskets, own_baskets, ["sme_id"])
        .select("*", posexplode("products").alias("place", "product_id"))
        .filter(~array_contains("held", col("product_id")))
        .withColumn("rating", get("ratings", "place"))
    )
    extra_keys = ["n_neighbours"] if neighbour_counts else []
    if neighbour_counts:
        votes = votes.withColumn("n_neighbours", explode(lit(list(neighbour_counts))))
        votes = votes.filter(col("rank") <= col("n_neighbours"))
    deviation = F.sum(col("similarity") * (col("rating") - col("their_mean")))
    return votes.groupBy("sme_id", *extra_keys, "product_id", "sector").agg(
        clip_rating(F.max("own_mean") + deviation / F.sum("similarity")).alias("score"),
        count("*").cast("int").alias("n_similar"),
        avg("rating").alias("avg_rating"),
    )


def sector_phrase() -> Column:
    """Return the SME's sector for use in an explanation, with a generic fallback if null."""
    return coalesce("sector", lit("your sector"))


def explanation() -> Column:
    """Return the customer-facing explanation for a row of ``predict_ratings``."""
    return format_string(
        "SMEs similar to yours in %s adopted this product"
        " with avg satisfaction of %s/5 (%d similar SMEs).",
        sector_phrase(),
        format_fixed_point(col("avg_rating"), 1),
        "n_similar",
    )


def with_neighbour_profiles(neighbours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each neighbour's sector and revenue; both are null if it is not registered."""
    neighbour_profiles = profiles.select(
        col("sme_id").alias("neighbour_id"),
        col("sector").alias("neighbour_sector"),
        col("annual_revenue_usd").alias("neighbour_revenue_usd"),
    )
    neighbour_profiles = materialise(neighbour_profiles)
    joined = salted_join(
        neighbours, neighbour_profiles, ["neighbour_id"], "sme_id", "left", hash_join
    )
    return joined.select(
        *neighbours.columns, "neighbour_sector", "neighbour_revenue_usd"
    )


def _n_bytes(n_predictions: int) -> int:
    return min(n_predictions * _PREDICTION_DTYPE.itemsize, 2**31 - 1)


def _packed(sizes: np.ndarray, predictions: pa.RecordBatch) -> pa.Array:
    records = np.empty(predictions.num_rows, _PREDICTION_DTYPE)
    for name in _PREDICTION_DTYPE.names:
        records[name] = to_numpy(predictions[name])
    return to_binary(sizes, records)


def _aggregate_votes(evidence: NeighbourEvidence, k: int, for_listed: bool) -> pa.Table:
    """Compute each rating vector's predictions, for either its listed or its unlisted members."""
    vectors = evidence.tastes
    n_listed = np.bincount(evidence.row[evidence.is_member], minlength=len(vectors))
    is_needed = (
        n_listed > 0 if for_listed else n_listed < to_numpy(vectors["n_members"])
    )
    match_indices = np.flatnonzero(
        is_needed[evidence.row] & (evidence.rank <= k + for_listed)
    )
    new_ratings = evidence.news.pick(match_indices)
    voters = match_indices[new_ratings.owners]
    products = np.unique(new_ratings.products)
    group_keys = evidence.row[voters] * len(products) + np.searchsorted(
        products, new_ratings.products
    )
    group_keys, group_ids, n_similar = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    rows, product_indices = np.divmod(group_keys, len(products))
    weights = evidence.similarity[voters]
    deviations = np.bincount(
        group_ids, weights * (new_ratings.values - evidence.mean[voters])
    )
    scores = to_numpy(vectors["own_mean"])[rows] + deviations / np.bincount(
        group_ids, weights
    )
    scores = np.clip(scores, MIN_RATING, MAX_RATING)
    predictions = pa.record_batch(
        {
            "product_id": products[product_indices],
            "score": scores,
            "n_similar": n_similar.astype(np.int32),
            "avg_rating": np.bincount(group_ids, new_ratings.values) / n_similar,
        }
    ).take(top_k_indices_per_row(rows, scores, product_indices, len(products)))
    sizes = np.bincount(rows, minlength=len(vectors))
    return pa.table(
        {
            "key": vectors["key"],
            "listed": to_list_array(
                n_listed, evidence.neighbour_id.filter(evidence.is_member)
            ),
            "for_listed": np.full(len(vectors), for_listed),
            "predictions": _packed(sizes, predictions),
        }
    ).filter(sizes > 0)
