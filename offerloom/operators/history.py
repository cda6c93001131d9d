"""Point-in-time reconstruction of baskets from feedback history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from offerloom.operators.baskets import explode_basket
from offerloom.operators.joins import salted_join
from offerloom.operators.ratings import (
    FEEDBACK_ORDER,
    PAIR_KEYS,
    WITHDRAWN_RATING,
    get_valid_feedback,
)
from offerloom.runtime import materialise


def get_baskets_as_of(
    as_of_points: DataFrame, baskets: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return ``products`` and ``ratings`` for each of ``as_of_points`` (moment, sme_id, at).

    ``as_of_points`` must be materialised. Each result is the SME's basket overridden by its
    feedback from strictly before ``at``, and may be empty. An active account has many as-of points
    and feedback rows, so a many-to-many join is avoided: earlier days are looked up in an array of
    each day's latest rating, and each window partition sorts only a single day.
    """
    valid_feedback = get_valid_feedback(feedback).join(
        as_of_points, "sme_id", "left_semi"
    )
    valid_feedback = materialise(valid_feedback.withColumn("day", to_date("rated_at")))
    latest_rating = max_by("rating", struct(*FEEDBACK_ORDER)).alias("rating")
    daily_ratings = sort_array(collect_list(struct("day", "rating"))).alias("days")
    rating_history = (
        valid_feedback.groupBy(*PAIR_KEYS, "day")
        .agg(latest_rating)
        .groupBy(PAIR_KEYS)
        .agg(daily_ratings)
    )
    pairs = baskets.select("sme_id", explode_basket()).join(
        rating_history, PAIR_KEYS, "full"
    )

    day = to_date("at")
    prior_days = F.filter("days", lambda entry: entry["day"] < day)
    start_of_day = salted_join(as_of_points, pairs, ["sme_id"], "moment").select(
        "moment",
        *PAIR_KEYS,
        day.alias("day"),
        col("at").alias("rated_at"),
        coalesce(try_element_at(prior_days, lit(-1))["rating"], "rating").alias("seen"),
        array_contains("days.day", day).eqNullSafe(True).alias("changes_today"),
    )
    start_of_day = materialise(start_of_day)
    # As-of rows have a null feedback id, so they sort before feedback with the same timestamp.
    day_window = Window.partitionBy(*PAIR_KEYS, "day").orderBy(*FEEDBACK_ORDER)
    intraday = start_of_day.filter("changes_today").unionByName(
        valid_feedback, allowMissingColumns=True
    )
    intraday = intraday.withColumn(
        "seen", coalesce(last("rating", True).over(day_window), "seen")
    )
    intraday = intraday.dropna(subset="moment").select(start_of_day.columns)
    entry = when(col("seen") != WITHDRAWN_RATING, struct("product_id", "seen"))
    entries = sort_array(collect_list(entry))
    return (
        start_of_day.filter("NOT changes_today")
        .union(intraday)
        .groupBy("moment")
        .agg(entries["product_id"].alias("products"), entries["seen"].alias("ratings"))
    )
