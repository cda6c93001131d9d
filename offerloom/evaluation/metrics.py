"""Ranking and rating metrics.

The ranking metrics are column expressions over the output of ``join_recommendations_to_truth``.
All are 0 for a row with no hits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from offerloom.functions.numeric import null_to_zero, total
from offerloom.operators.joins import join_lookup
from offerloom.operators.ratings import MIN_RELEVANT_RATING
from offerloom.operators.splits import TEST, TRAIN
from offerloom.operators.totals import row_count, sme_count

UNSEEN_POPULARITY = 1e-6


def build_ground_truth(split: DataFrame) -> DataFrame:
    """Return each SME's ``relevant`` products: those it rated highly in the test set.

    Only SMEs with at least one training rating and one relevant product are included.
    """
    is_relevant = (col("split") == TEST) & (col("rating") >= MIN_RELEVANT_RATING)
    relevant = sort_array(collect_list(when(is_relevant, col("product_id"))))
    return (
        split.groupBy("sme_id")
        .agg(
            relevant.alias("relevant"), bool_or(col("split") == TRAIN).alias("trained")
        )
        .filter(col("trained") & (size("relevant") > 0))
        .drop("trained")
    )


def join_recommendations_to_truth(
    truth: DataFrame, ranked: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the ``recommended`` list (possibly empty) and its ``hit_ranks`` to each ``truth`` row."""
    join_keys = ["sme_id", *extra_keys]
    products_by_rank = sort_array(collect_list(struct("rank", "product_id")))[
        "product_id"
    ]
    rec_lists = ranked.groupBy(join_keys).agg(products_by_rank.alias("recommended"))
    ranks = transform(
        "recommended", lambda p, i: when(array_contains("relevant", p), i + 1)
    )
    return (
        truth.join(rec_lists, join_keys, "left")
        .withColumn("recommended", coalesce("recommended", array()))
        .withColumn("hit_ranks", array_compact(ranks))
    )


def n_hits(k: int) -> Column:
    """Return the number of relevant products in the top ``k``."""
    return size(_hit_ranks_at_k(k))


def precision(k: int) -> Column:
    """Return precision@k: hits divided by ``k``, even if the list is shorter than ``k``."""
    return null_to_zero(try_divide(n_hits(k), lit(k)))


def recall(k: int) -> Column:
    """Return recall@k: hits divided by the number of relevant products."""
    return null_to_zero(try_divide(n_hits(k), size("relevant")))


def average_precision(k: int) -> Column:
    """Return AP@k: the sum of the precision at each hit, divided by the maximum possible hits."""
    precisions = transform(
        _hit_ranks_at_k(k), lambda rank, n_prior_hits: (n_prior_hits + 1) / rank
    )
    return null_to_zero(try_divide(total(precisions), least(lit(k), size("relevant"))))


def ndcg(k: int) -> Column:
    """Return NDCG@k, where the ideal ranking is the same list with its hits moved to the top."""
    return _ndcg(k, size("hit_ranks"))


def ndcg_of_cut_list(k: int) -> Column:
    """Return ``ndcg`` of the list truncated to the top ``k``."""
    return _ndcg(k, n_hits(k))


def standard_ndcg(k: int) -> Column:
    """Return NDCG@k, where the ideal ranking starts with all relevant products."""
    return _ndcg(k, size("relevant"))


def compute_mean_metrics(
    eval_df: DataFrame, cutoffs: Sequence[int], **metrics: Callable[[int], Column]
) -> DataFrame:
    """Return one row per cutoff ``k`` with ``n_smes`` and each metric's mean, in a single pass."""
    rows = [
        struct(
            lit(k).alias("k"),
            count("*").alias("n_smes"),
            *[avg(metric(k)).alias(name) for name, metric in metrics.items()],
        )
        for k in cutoffs
    ]
    return eval_df.agg(array(*rows).alias("rows")).select(inline("rows"))


def coverage_by_cutoff(
    ranked: DataFrame, products: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """For each cutoff ``k``, return the share of ``products`` that appear in any top-k list."""
    best_ranks = ranked.groupBy("product_id").agg(F.min("rank").alias("rank"))
    rows = [
        struct(lit(k).alias("k"), count_if(col("rank") <= k).alias("n"))
        for k in cutoffs
    ]
    counts = best_ranks.agg(array(*rows).alias("rows")).select(inline("rows"))
    return counts.select(
        "k", try_divide("n", row_count(products)).alias("coverage_at_k")
    )


def coverage_and_novelty(
    ranked: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with the catalogue coverage and novelty of the recommendations.

    Novelty is the mean self-information, in bits, of a list's products, so rarely adopted products
    score higher. An SME without recommendations counts as 0.
    """
    adopter_counts = ratings.groupBy("product_id").count()
    n_smes = sme_count(ratings)
    self_information = -log2(coalesce(col("count") / n_smes, lit(UNSEEN_POPULARITY)))
    rec_lists = (
        join_lookup(ranked, adopter_counts, ["product_id"], "sme_id", "left")
        .withColumn("surprise", self_information)
        .groupBy("sme_id")
        .agg(
            avg("surprise").alias("novelty"), collect_list("product_id").alias("picks")
        )
    )
    is_first_item = col("place") == 0
    summary = rec_lists.select(
        "novelty", posexplode("picks").alias("place", "product_id")
    ).agg(
        count_if(is_first_item).alias("n_lists"),
        count_distinct("product_id").alias("n_products"),
        null_to_zero(F.sum(when(is_first_item, col("novelty")))).alias("novelty"),
    )
    return summary.select(
        "n_lists",
        "n_products",
        try_divide("n_products", row_count(products)).alias("coverage"),
        try_divide("novelty", n_smes).alias("novelty"),
    )


def rating_error_aggregates(prediction_col: str = "prediction") -> list[Column]:
    """Return ``rmse`` and ``mae`` aggregates against ``rating``, ignoring null predictions."""
    error = col(prediction_col) - col("rating")
    return [sqrt(avg(error * error)).alias("rmse"), avg(F.abs(error)).alias("mae")]


def hit_aggregates(k: int) -> list[Column]:
    """Return ``n_hits`` and ``precision_at_<k>`` aggregates over rows with ``hit_ranks``."""
    hits = null_to_zero(F.sum(n_hits(k)))
    return [
        hits.alias("n_hits"),
        try_divide(hits, k * count("*")).alias(f"precision_at_{k}"),
    ]


def _hit_ranks_at_k(k: int) -> Column:
    return F.filter("hit_ranks", lambda rank: rank <= k)


def _dcg(ranks: Column) -> Column:
    return total(transform(ranks, lambda rank: 1 / log2(rank + 1)))


def _ndcg(k: int, n_ideal_hits: Column) -> Column:
    ideal_ranks = sequence(lit(1), least(lit(k), n_ideal_hits))
    return when(n_hits(k) > 0, _dcg(_hit_ranks_at_k(k)) / _dcg(ideal_ranks)).otherwise(
        0.0
    )
