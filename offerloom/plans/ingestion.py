"""Jobs that ingest raw data and incrementally update the stored log and ratings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from offerloom.operators import corrections
from offerloom.operators.profiling import profile_columns
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.plans.ledger import RatingsLedger
from offerloom.plans.portfolio import Portfolio, Recommenders
from offerloom.runtime import materialise, run_concurrently
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import crm_lines
from offerloom.sources.csv_exports import REQUIRED_COLUMNS, read_exports
from offerloom.sources.schemas import CRM_LINES, FEEDBACK, LOG
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table
from offerloom.sources.validation import warn_on_nulls

logger = logging.getLogger(__name__)

LOG_PARTITION_COLUMN = "interaction_quarter"


def load_raw_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the four CSV exports into typed tables, and return a profile of each column.

    The output folder can be used as the input folder of other jobs.
    """
    store = Store(spark, output_dir)
    exports = read_exports(spark, input_dir, settings.catalogue.fallback_products)

    def load_table(name: str) -> DataFrame:
        if name != LOG:
            return store.write(name, exports[name])
        with_quarter = exports[name].withColumn(
            LOG_PARTITION_COLUMN, trunc("interaction_date", "quarter")
        )
        return store.write(
            name, with_quarter, partition_by=[LOG_PARTITION_COLUMN]
        ).drop(LOG_PARTITION_COLUMN)

    loaded_tables = run_concurrently(*[partial(load_table, name) for name in exports])
    column_profiles = materialise(profile_columns(dict(zip(exports, loaded_tables))))
    for row in column_profiles.collect():
        if row.column_name in REQUIRED_COLUMNS[row.table_name]:
            warn_on_nulls(row.table_name, {row.column_name: row.n_null})
    return column_profiles


def crm_export_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CRM export lines into typed events, and quarantine malformed lines."""
    store = Store(spark, output_dir)
    parsed = materialise(crm_lines.parse_lines(read_table(spark, input_dir, CRM_LINES)))
    events, _, counts = run_concurrently(
        lambda: store.write("crm_events", crm_lines.get_latest_events(parsed)),
        lambda: store.write("crm_quarantine", crm_lines.get_bad_lines(parsed)),
        lambda: store.write(
            "crm_line_counts", crm_lines.count_lines_by_status(parsed)
        ).first(),
    )
    logger.info("CRM lines: %s", counts.asDict())
    return events


def interaction_log_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected CRM events into a stored copy of the log, and return that log.

    The first run copies the full log. Later runs write only new or changed events.
    """
    store = Store(spark, output_dir)
    log = read_table(spark, input_dir, LOG)
    ledger = RatingsLedger(store)
    merged_log = store.table("merged_log", ["interaction_id"])

    def sync_source_log() -> None:
        if not merged_log.exists():
            merged_log.replace(corrections.mark_unchanged(log))
            return
        new_events = materialise(
            log.join(merged_log.read(), "interaction_id", "left_anti")
        )
        if not new_events.isEmpty():
            merged_log.upsert(corrections.mark_unchanged(new_events))

    run_concurrently(
        lambda: ledger.add_corrections(
            crm_export_ingest(spark, input_dir, store.folder)
        ),
        sync_source_log,
    )
    updates = materialise(
        corrections.filter_new_or_changed_events(
            ledger.corrections.read(), merged_log.read()
        )
    )
    if not updates.isEmpty():
        merged_log.upsert(corrections.with_merge_action(updates, log))
    return merged_log.read().drop("recorded_at")


def ratings_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new and corrected CRM events to the stored ratings, and return the rating changes.

    Changes are cumulative over all CRM batches ingested so far, relative to the input log.
    """
    store = Store(spark, output_dir)
    ledger = RatingsLedger(store)
    ledger.add_corrections(crm_export_ingest(spark, input_dir, store.folder))
    return corrections.get_rating_changes(
        ledger.rerate(read_table(spark, input_dir, LOG))
    )


def feedback_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert explicit SME feedback into the ratings, overriding those derived from the log."""
    ledger = RatingsLedger(Store(spark, output_dir))
    ledger.add_feedback(read_table(spark, input_dir, FEEDBACK))
    ledger.rerate(read_table(spark, input_dir, LOG))
    return ledger.ratings.read()


def recommendation_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply CRM events and feedback to the stored ratings, and republish the recommendations.

    Returns a diff against the recommendations derived from the input log alone: every entry in
    either list, with its old and new rank.
    """
    portfolio = Portfolio(spark, input_dir, settings)
    store = Store(spark, output_dir)
    ledger = RatingsLedger(store)
    n = settings.lists.n_recommended
    run_concurrently(
        lambda: ledger.add_corrections(
            crm_export_ingest(spark, input_dir, store.folder)
        ),
        lambda: ledger.add_feedback(portfolio.table(FEEDBACK)),
    )
    old_ratings = ledger.rerate(portfolio.log).select(
        *PAIR_KEYS, col("old_rating").alias("rating")
    )
    old_recommenders = Recommenders(portfolio, old_ratings.dropna())
    new_recommenders = Recommenders(portfolio, ledger.ratings.read())
    old_recommendations, new_recommendations = run_concurrently(
        lambda: old_recommenders.by_neighbours(n),
        lambda: store.write("recommendations", new_recommenders.by_neighbours(n)),
    )
    return corrections.diff_ranked_lists(old_recommendations, new_recommendations)
