"""Attribution of adoptions to the offers shown shortly before them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    unix_date,
)

from offerloom.operators.joins import salted_join
from offerloom.operators.ratings import PAIR_KEYS


def deduplicate_offers(impressions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per offer with its SME, product, ``shown_on`` date and ``extra_cols``."""
    shown_on = col("shown_at").cast("date").alias("shown_on")
    return impressions.select(
        "offer_id", *PAIR_KEYS, shown_on, *extra_cols
    ).dropDuplicates(["offer_id"])


def with_adoption(
    offers: DataFrame, adoptions: DataFrame, window_days: int
) -> DataFrame:
    """Add ``adopted_on``: the first adoption 0 to ``window_days`` after the offer, or null.

    A range join would pair every offer of an account with every adoption. Instead, dates are
    bucketed into window-length periods, and each SME-product pair gets one row per period with
    the adoption dates of that period and the next, so an offer matches at most one row. Adoptions
    outside the date range covered by the offers are not read. ``offers`` should be materialised.
    """

    def to_period(date_col: str) -> Column:
        return floor(unix_date(date_col) / (window_days + 1))

    min_date, max_date = offers.agg(F.min("shown_on"), F.max("shown_on")).first()
    in_date_range = col("day").between(
        lit(min_date), date_add(lit(max_date), window_days)
    )
    adoption_days = (
        adoptions.filter(in_date_range)
        .withColumn("period", explode(array(to_period("day"), to_period("day") - 1)))
        .groupBy(*PAIR_KEYS, "period")
        .agg(collect_set("day").alias("days"))
    )
    in_window = F.filter(
        "days", lambda day: datediff(day, "shown_on").between(0, window_days)
    )
    bucketed_offers = offers.withColumn("period", to_period("shown_on"))
    joined = salted_join(
        bucketed_offers,
        adoption_days,
        [*PAIR_KEYS, "period"],
        salt_by="offer_id",
        how="left",
    )
    return joined.select(*offers.columns, array_min(in_window).alias("adopted_on"))
