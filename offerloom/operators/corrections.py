"""Change detection for upserting new and corrected CRM events into the log and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
)

from offerloom.operators.joins import broadcast_if_small, narrowed_to
from offerloom.operators.ratings import PAIR_KEYS, get_adoption_events
from offerloom.sources.schemas import EVENT_COLUMNS

UNCHANGED = "unchanged"


def mark_unchanged(log: DataFrame) -> DataFrame:
    """Project the log to the merged log schema, with every row marked unchanged."""
    action = lit(UNCHANGED).alias("merge_action")
    return log.select("interaction_id", *EVENT_COLUMNS, "recorded_at", action)


def with_merge_action(incoming: DataFrame, log: DataFrame) -> DataFrame:
    """Return incoming events as log rows, marked inserted, updated or unchanged against ``log``.

    Existing events keep their ``recorded_at``; new events get the current UTC timestamp.
    """
    existing = log.select(
        "interaction_id", "recorded_at", struct(*EVENT_COLUMNS).alias("logged")
    )
    action = when(isnull("logged"), "inserted")
    action = action.when(col("logged") == struct(*EVENT_COLUMNS), UNCHANGED)
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    matched = narrowed_to(existing, incoming.select("interaction_id"))
    return incoming.join(matched, "interaction_id", "left").select(
        "interaction_id",
        *EVENT_COLUMNS,
        coalesce("recorded_at", now).alias("recorded_at"),
        action.otherwise("updated").alias("merge_action"),
    )


def filter_new_or_changed_events(
    incoming: DataFrame, stored_log: DataFrame
) -> DataFrame:
    """Return the incoming events that are missing from the stored log or differ from it."""
    classified = with_merge_action(incoming, stored_log)
    return classified.filter(col("merge_action") != UNCHANGED).drop(
        "recorded_at", "merge_action"
    )


def compare_pair_ratings(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute ``old_rating`` and ``new_rating`` per SME-product pair in one scan; null if unrated."""
    replaced_ids = corrections.select("interaction_id", lit(True).alias("replaced"))
    flagged_log = log.join(broadcast_if_small(replaced_ids), "interaction_id", "left")
    old_events = flagged_log.withColumns(
        {"in_old": lit(True), "in_new": isnull("replaced")}
    )
    new_events = corrections.withColumns({"in_old": lit(False), "in_new": lit(True)})
    return (
        get_adoption_events(
            old_events.unionByName(new_events, allowMissingColumns=True)
        )
        .groupBy(PAIR_KEYS)
        .agg(
            F.max(when(col("in_old"), col("rating"))).alias("old_rating"),
            F.max(when(col("in_new"), col("rating"))).alias("new_rating"),
        )
    )


def get_rating_changes(compared_ratings: DataFrame) -> DataFrame:
    """Return the pairs whose rating changed, labelled with ``change_kind``."""
    old = col("old_rating")
    new = col("new_rating")
    change_kind = when(old.isNull(), "added").when(new.isNull(), "removed")
    change_kind = change_kind.when(new > old, "raised").otherwise("lowered")
    return compared_ratings.filter(~old.eqNullSafe(new)).withColumn(
        "change_kind", change_kind
    )


def diff_ranked_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two sets of ranked lists and label each entry with ``change_kind``."""
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    change_kind = when(old_rank.isNull(), "added").when(new_rank.isNull(), "dropped")
    change_kind = change_kind.when(old_rank != new_rank, "moved").otherwise("kept")
    old = old.selectExpr(*PAIR_KEYS, "rank AS old_rank")
    new = new.selectExpr(*PAIR_KEYS, "rank AS new_rank", "score AS new_score")
    return old.join(new, PAIR_KEYS, "full").withColumn("change_kind", change_kind)
