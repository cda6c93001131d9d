"""Storage for ratings and for the corrections and feedback applied to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from offerloom.operators.corrections import compare_pair_ratings
from offerloom.operators.joins import narrowed_to
from offerloom.operators.ratings import (
    FEEDBACK_ORDER,
    PAIR_KEYS,
    invalid_feedback,
    get_latest_feedback,
    apply_feedback,
)
from offerloom.runtime import materialise
from offerloom.sources.store import Store, StoredTable


class RatingsLedger:
    """Maintains a single ``ratings`` table from events and feedback.

    Stores the latest correction per event and the latest feedback per SME-product pair, and always
    derives ratings from the log and those two tables. Updates are therefore idempotent: batches
    may be split across runs, arrive out of order or be delivered twice, the log may grow between
    runs, and an interrupted run can be retried.
    """

    def __init__(self, store: Store):
        self.ratings = store.table("ratings", PAIR_KEYS)
        self.corrections = store.table("crm_corrections", ["interaction_id"])
        self._feedback = store.table("standing_feedback", PAIR_KEYS)
        self._store = store

    def add_corrections(self, events: DataFrame) -> None:
        """Upsert CRM events (one per id), skipping any with a lower ``line_id`` than is stored."""
        _upsert_latest(self.corrections, events, ["line_id"])

    def add_feedback(self, feedback: DataFrame) -> None:
        """Upsert the latest valid feedback for each pair, and quarantine invalid rows."""
        self._store.write("invalid_feedback", invalid_feedback(feedback))
        _upsert_latest(self._feedback, get_latest_feedback(feedback), FEEDBACK_ORDER)

    def rerate(self, log: DataFrame) -> DataFrame:
        """Recompute ratings, write the changes, and return the ``compare_pair_ratings`` result."""
        corrections = (
            self.corrections.read() if self.corrections.exists() else log.limit(0)
        )
        comparison = materialise(compare_pair_ratings(log, corrections))
        derived = comparison.select(
            *PAIR_KEYS, col("new_rating").alias("rating")
        ).dropna()
        feedback = (
            self._feedback.read() if self._feedback.exists() else derived.limit(0)
        )
        current = apply_feedback(derived, feedback)
        if self.ratings.exists() and self.ratings.read().columns == current.columns:
            value = struct("rating", "origin")
            stored = self.ratings.read().select(*PAIR_KEYS, value.alias("stored"))
            changes = current.join(stored, PAIR_KEYS, "full").filter(
                ~value.eqNullSafe(col("stored"))
            )
            self.ratings.upsert(changes.drop("stored"), removed=isnull("rating"))
        else:
            self.ratings.replace(current)
        return comparison


def _upsert_latest(
    table: StoredTable, updates: DataFrame, order_cols: Sequence[str]
) -> None:
    if table.exists():
        version = struct(*order_cols)
        existing = narrowed_to(table.read(), updates.select(table.keys))
        joined = updates.join(
            existing.select(*table.keys, version.alias("held")), table.keys, "left"
        )
        updates = joined.filter(isnull("held") | (version >= col("held"))).select(
            updates.columns
        )
    table.upsert(updates)
