"""Popularity recommender, used as the baseline and the fallback for other recommenders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, count, desc, explode, lit, sequence

from offerloom.functions.numeric import null_to_zero
from offerloom.operators.baskets import is_new_product
from offerloom.operators.joins import join_lookup
from offerloom.operators.ranking import top_n_per_key
from offerloom.operators.ratings import filter_relevant_ratings
from offerloom.runtime import repartition_for_compute


def rank_by_popularity(ratings: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank products by their count of relevant ratings (``n_fans``), with ``place`` starting at 1.

    Products without relevant ratings are omitted.
    """
    rating_counts = (
        filter_relevant_ratings(ratings)
        .groupBy(*group_cols, "product_id")
        .agg(count("*").alias("n_fans"))
    )
    return top_n_per_key(
        rating_counts, group_cols, [desc("n_fans"), "product_id"], None, "place"
    )


def recommend(
    smes: DataFrame,
    popularity_ranking: DataFrame,
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` most popular products that are not already in each SME's ``products``.

    For an SME holding h products, these are within the top n + h ranks, so only those are joined.
    """
    ranks = sequence(lit(1), n + null_to_zero(array_size("products")))
    sme_ranks = repartition_for_compute(
        smes.select("sme_id", *group_cols, "products"), "sme_id"
    )
    sme_ranks = sme_ranks.withColumn("place", explode(ranks))
    popular_products = join_lookup(
        sme_ranks, popularity_ranking, [*group_cols, "place"], "sme_id"
    )
    candidates = popular_products.filter(is_new_product()).drop("products")
    offers = top_n_per_key(candidates, ["sme_id", *group_cols], ["place"], n)
    return offers.select(*group_cols, "sme_id", "rank", "product_id", "n_fans")
