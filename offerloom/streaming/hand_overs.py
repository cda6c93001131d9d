"""Track each SME's serving mode transitions from the event stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    sort_array,
    struct,
)

from offerloom.functions.hashing import hash_bucket
from offerloom.operators.joins import narrowed_to
from offerloom.operators.ranking import top_n_per_key
from offerloom.operators.ratings import PAIR_KEYS, get_adoption_dates
from offerloom.recommenders.routing import MODE_TRANSITIONS
from offerloom.runtime import materialise
from offerloom.settings import StreamSettings
from offerloom.sources.store import Store
from offerloom.streaming.runner import run_foreach_batch, read_or_empty

# A product's adoption date can only move earlier, so new events only need to be compared with
# each SME's earliest few products.
MAX_TRACKED_PRODUCTS = max(n_products for n_products, _, _ in MODE_TRANSITIONS)

# The state is partitioned by a hash of the SME ID, so a batch reads only the affected buckets.
STATE_BUCKETS = 64

_STATE_SCHEMA = (
    "sme_id string, earliest array<struct<day: date, product_id: bigint>>, bucket int"
)
_TRANSITION_SCHEMA = "sme_id string, to_mode string, from_mode string, changed_on date"


def track_mode_transitions(
    events: DataFrame, store: Store, settings: StreamSettings
) -> DataFrame:
    """Upsert transitions that are new or backdated by a late event, and return all transitions.

    State is kept in a table rather than a per-key stateful function, so that events from
    high-volume accounts are pre-aggregated before the shuffle.
    """
    state_table = store.table("earliest_products", ["sme_id"], partition_by=["bucket"])
    transitions_table = store.table("hand_overs", ["sme_id", "to_mode"])

    def process_batch(adoptions: DataFrame) -> None:
        updates = materialise(
            compute_state_updates(read_or_empty(state_table, _STATE_SCHEMA), adoptions)
        )
        changed_transitions = array_except(
            _derive_transitions("earliest"), _derive_transitions("before")
        )
        # Write the state last, so a batch replayed after a failure between writes finds the same changes.
        transitions_table.upsert(updates.select("sme_id", inline(changed_transitions)))
        state_table.upsert(updates.select("sme_id", "earliest", _state_bucket()))

    run_foreach_batch(
        get_adoption_dates(events), process_batch, transitions_table.folder, settings
    )
    return read_or_empty(transitions_table, _TRANSITION_SCHEMA)


def compute_state_updates(state: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Return the SMEs whose ``earliest`` products changed, with the previous value in ``before``."""
    first_adoptions = adoptions.groupBy(PAIR_KEYS).agg(F.min("day").alias("day"))
    incoming = materialise(
        top_n_per_key(
            first_adoptions, ["sme_id"], ["day", "product_id"], MAX_TRACKED_PRODUCTS
        )
        .groupBy("sme_id")
        .agg(collect_list(struct("day", "product_id")).alias("arrived"))
    )
    affected_buckets = [
        row.bucket for row in incoming.select(_state_bucket()).distinct().collect()
    ]
    state = state.filter(col("bucket").isin(affected_buckets))
    merged = col("both")
    deduplicated = F.filter(
        merged,
        lambda entry, i: array_position(merged["product_id"], entry.product_id)
        == i + 1,
    )
    return (
        incoming.join(narrowed_to(state, incoming.select("sme_id")), "sme_id", "left")
        .withColumn("before", coalesce("earliest", array()))
        .withColumn("both", sort_array(concat("before", "arrived")))
        .select(
            "sme_id",
            "before",
            F.slice(deduplicated, 1, MAX_TRACKED_PRODUCTS).alias("earliest"),
        )
        .filter(col("earliest") != col("before"))
    )


def _state_bucket() -> Column:
    return hash_bucket("sme_id", STATE_BUCKETS).alias("bucket")


def _derive_transitions(products_col: str) -> Column:
    candidates = [
        struct(
            lit(to_mode).alias("to_mode"),
            lit(from_mode).alias("from_mode"),
            get(products_col, n_products - 1)["day"].alias("changed_on"),
        )
        for n_products, from_mode, to_mode in MODE_TRANSITIONS
    ]
    return F.filter(
        array(*candidates), lambda transition: transition.changed_on.isNotNull()
    )
