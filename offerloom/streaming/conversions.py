"""Attribute adoptions to offers from two streams whose events may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lit,
)

from offerloom.evaluation.attribution import deduplicate_offers, with_adoption
from offerloom.functions.dates import month_start
from offerloom.operators.joins import broadcast_if_small
from offerloom.operators.ratings import PAIR_KEYS, get_adoption_dates
from offerloom.runtime import materialise, run_concurrently
from offerloom.settings import StreamSettings
from offerloom.sources.store import Store
from offerloom.streaming.runner import run_foreach_batch, read_or_empty

_CONVERSION_SCHEMA = """
    offer_id bigint, sme_id string, product_id bigint, strategy string, adopted_on date,
    days_to_adopt int"""


def track_conversions(
    impressions: DataFrame,
    events: DataFrame,
    window_days: int,
    store: Store,
    settings: StreamSettings,
) -> DataFrame:
    """Upsert one conversion per converted offer, and return all conversions.

    Either side can arrive arbitrarily late, so a watermarked stream-stream join would drop data.
    Instead, both sides are stored in tables partitioned by month. Each micro-batch re-attributes
    the offers it may affect, reading only partitions within the attribution window of its dates.
    """
    offers_table = store.table("seen_offers", ["offer_id"], partition_by=["month"])
    adoptions_table = store.table(
        "seen_adoptions", [*PAIR_KEYS, "day"], partition_by=["month"]
    )
    conversions_table = store.table("conversions", ["offer_id"])

    def process_batch(batch_df: DataFrame) -> None:
        distinct_df = materialise(batch_df.distinct())
        is_offer = isnotnull("offer_id")
        event_date = coalesce("day", col("shown_at").cast("date"))
        new_offers = deduplicate_offers(distinct_df.filter(is_offer), "strategy")
        affected_pairs, (start_date, end_date), _, _ = run_concurrently(
            lambda: broadcast_if_small(distinct_df.select(PAIR_KEYS).distinct()),
            lambda: distinct_df.agg(
                date_sub(F.min(event_date), window_days), F.max(event_date)
            ).first(),
            lambda: offers_table.upsert(
                new_offers.select("*", _month_partition("shown_on"))
            ),
            lambda: adoptions_table.upsert(
                distinct_df.filter(~is_offer).select(
                    *PAIR_KEYS, "day", _month_partition("day")
                )
            ),
        )
        candidate_offers = _filter_date_range(
            offers_table.read(), "shown_on", lit(start_date), lit(end_date)
        )
        window_end = date_add(lit(end_date), window_days)
        candidate_adoptions = _filter_date_range(
            adoptions_table.read(), "day", lit(start_date), window_end
        )
        attributed_offers = with_adoption(
            materialise(candidate_offers.join(affected_pairs, PAIR_KEYS, "left_semi")),
            candidate_adoptions.join(affected_pairs, PAIR_KEYS, "left_semi"),
            window_days,
        )
        days_to_adopt = datediff("adopted_on", "shown_on").alias("days_to_adopt")
        converted_offers = attributed_offers.filter(isnotnull("adopted_on"))
        conversions_table.upsert(
            converted_offers.select(
                "offer_id", *PAIR_KEYS, "strategy", "adopted_on", days_to_adopt
            )
        )

    offer_stream = impressions.select("offer_id", *PAIR_KEYS, "strategy", "shown_at")
    combined_stream = offer_stream.unionByName(
        get_adoption_dates(events), allowMissingColumns=True
    )
    run_foreach_batch(
        combined_stream, process_batch, conversions_table.folder, settings
    )
    return read_or_empty(conversions_table, _CONVERSION_SCHEMA)


def _month_partition(date_column: str) -> Column:
    return month_start(col(date_column)).alias("month")


def _filter_date_range(
    df: DataFrame, date_column: str, start_date: Column, end_date: Column
) -> DataFrame:
    partition_filter = col("month").between(month_start(start_date), end_date)
    return df.filter(partition_filter & col(date_column).between(start_date, end_date))
