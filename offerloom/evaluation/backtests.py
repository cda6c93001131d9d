"""Backtests: fit recommenders on historical data and evaluate them on later adoptions."""

from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
)

from offerloom.evaluation.metrics import hit_aggregates, join_recommendations_to_truth
from offerloom.functions.dates import month_start
from offerloom.operators.baskets import explode_basket, baskets_of
from offerloom.operators.encoding import UNKNOWN, FeatureEncoder
from offerloom.operators.ranking import top_products
from offerloom.operators.ratings import (
    PAIR_KEYS,
    get_adoption_events,
    filter_relevant_ratings,
)
from offerloom.recommenders import item_cf, popularity
from offerloom.recommenders.cold_start import LookAlikes
from offerloom.runtime import materialise, run_concurrently, repartition_for_compute
from offerloom.sources.store import Store

MONTH = "month_start"
MONTHS_PER_COMMIT = 36


def monthly_backtest(
    interactions: DataFrame, store: Store, n_item_neighbours: int, k: int
) -> DataFrame:
    """Evaluate models fitted on earlier months against each month's new adoptions.

    Each month's product similarities and popularity ranking are persisted in ``store``; months
    that are already stored are not refitted.
    """
    intervals = materialise(_rating_validity_intervals(interactions))
    truth = materialise(_new_adoptions_by_month(intervals))
    months = sorted(row[0] for row in truth.select(MONTH).distinct().collect())
    as_of_ratings = intervals.join(truth.select("sme_id", MONTH), "sme_id").filter(
        _is_valid_at(col(MONTH))
    )
    (similarities, popularity_ranks), baskets = run_concurrently(
        lambda: _load_or_fit_monthly_models(intervals, months, store),
        lambda: materialise(baskets_of(as_of_ratings, [MONTH])),
    )

    def evaluate(model_name: str, ranked: DataFrame) -> DataFrame:
        eval_df = join_recommendations_to_truth(truth, ranked, [MONTH])
        monthly = eval_df.groupBy(MONTH, lit(model_name).alias("model_name"))
        return monthly.agg(count("*").alias("n_smes"), *hit_aggregates(k))

    item_cf_recs = item_cf.recommend(baskets, similarities, n_item_neighbours, k, MONTH)
    popularity_recs = popularity.recommend(baskets, popularity_ranks, k, [MONTH])
    return evaluate("item_cf", item_cf_recs).unionByName(
        evaluate("popularity", popularity_recs)
    )


def _rating_validity_intervals(interactions: DataFrame) -> DataFrame:
    """Return each pair's rating as of every ``month`` with an event, valid ``until`` the next."""
    events = get_adoption_events(interactions).filter(isnotnull("interaction_date"))
    monthly = events.groupBy(
        *PAIR_KEYS, month_start(col("interaction_date")).alias("month")
    )
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    return repartition_for_compute(
        monthly.agg(F.max("rating").alias("rating")), "sme_id"
    ).select(
        *PAIR_KEYS,
        "month",
        lead("month").over(pair_window).alias("until"),
        F.max("rating").over(pair_window).alias("rating"),
        lag("month").over(pair_window).isNull().alias("is_new"),
    )


def _is_valid_at(start: Column) -> Column:
    """Return whether a rating's validity interval covers the ``start`` of a month."""
    return (start > col("month")) & (isnull("until") | (start <= col("until")))


def _new_adoptions_by_month(intervals: DataFrame) -> DataFrame:
    """Collect newly adopted products as ``relevant`` per SME and month, except its first month."""
    by_sme_month = intervals.filter("is_new").groupBy(
        "sme_id", col("month").alias(MONTH)
    )
    return (
        by_sme_month.agg(collect_list("product_id").alias("relevant"))
        .withColumn("first_month", F.min(MONTH).over(Window.partitionBy("sme_id")))
        .filter(col(MONTH) > col("first_month"))
        .drop("first_month")
    )


def _load_or_fit_monthly_models(
    intervals: DataFrame, months: list[date], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Fit and store the missing months in batches, then return the models of all stored months."""
    similarities = store.table(
        "monthly_similarities", [MONTH, *item_cf.PRODUCT_PAIR_KEYS]
    )
    popularity_ranks = store.table("monthly_popularity", [MONTH, "product_id"])

    def fit(month_batch: tuple[date, ...]) -> None:
        valid_months = F.filter(
            lit(list(month_batch)).cast("array<date>"), _is_valid_at
        )
        ratings = repartition_for_compute(intervals, "sme_id").withColumn(
            MONTH, explode(valid_months)
        )
        baskets = materialise(baskets_of(ratings, [MONTH]))
        # Write similarities last: their presence marks a month as complete.
        popularity_ranks.upsert(
            popularity.rank_by_popularity(
                baskets.select(MONTH, explode_basket()), [MONTH]
            )
        )
        similarities.upsert(item_cf.compute_product_similarities(baskets, [MONTH]))

    if not similarities.exists():
        fit(tuple(months[:MONTHS_PER_COMMIT]))
    completed = {
        row[0] for row in similarities.read().select(MONTH).distinct().collect()
    }
    for pending in batched(
        [month for month in months if month not in completed], MONTHS_PER_COMMIT
    ):
        fit(pending)
    return similarities.read(), popularity_ranks.read()


def cold_start_backtest(
    features: DataFrame, ratings: DataFrame, n_neighbours: int, k: int
) -> DataFrame:
    """Evaluate cold-start recommendations by sector, holding out the latest registration year."""
    year = F.year("registration_date")
    is_new_sme = coalesce(year == features.agg(F.max(year)).first()[0], lit(False))
    truth = (
        filter_relevant_ratings(ratings)
        .groupBy("sme_id")
        .agg(collect_list("product_id").alias("relevant"))
    )
    existing_smes = features.filter(~is_new_sme)
    new_smes, model = run_concurrently(
        lambda: materialise(features.filter(is_new_sme).join(truth, "sme_id")),
        lambda: LookAlikes.fit(
            FeatureEncoder.fit(features), existing_smes, n_neighbours
        ),
    )
    ranked = top_products(
        model.score_products(new_smes, ["sme_id"], baskets_of(ratings)), k
    )
    by_sector = join_recommendations_to_truth(
        new_smes.fillna(UNKNOWN, "sector"), ranked
    ).groupBy("sector")
    return by_sector.agg(count("*").alias("n_smes"), *hit_aggregates(k))
