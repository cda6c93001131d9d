"""Jobs for A/B test assignment and analysis, and for weekly production monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.evaluation import monitoring
from offerloom.evaluation.attribution import deduplicate_offers, with_adoption
from offerloom.operators.ratings import get_adoption_dates, best_ratings
from offerloom.runtime import materialise
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.schemas import IMPRESSIONS, LOG, REGISTRY
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table

N_MONITORED_SLOTS = 3


def ab_arm_assignment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each registered SME's deterministic arm: 20% popularity, 60% hybrid, 20% cold start."""
    registry = read_table(spark, input_dir, REGISTRY)
    assignments = monitoring.assign_arms(registry, settings.monitoring.experiment_name)
    return Store(spark, output_dir).write("arm_assignment", assignments)


def ab_adoption_readout(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each experiment arm's adoption rate and its lift over the control."""
    offers = deduplicate_offers(read_table(spark, input_dir, IMPRESSIONS), "strategy")
    return monitoring.compute_adoption_lift(
        _attribute_adoptions(offers, input_dir, settings)
    )


def weekly_precision_monitor(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the weekly precision of the top three offers against a target lift over the control."""
    impressions = read_table(spark, input_dir, IMPRESSIONS)
    top_impressions = impressions.filter(col("slot_no").between(1, N_MONITORED_SLOTS))
    attributed = _attribute_adoptions(
        deduplicate_offers(top_impressions, "strategy", "list_id"), input_dir, settings
    )
    target_lift = settings.monitoring.target_lift
    return monitoring.weekly_precision(attributed, N_MONITORED_SLOTS, target_lift)


def weekly_rmse_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the weekly RMSE of served scores against observed ratings, and flag when to retrain."""
    offers = materialise(
        deduplicate_offers(read_table(spark, input_dir, IMPRESSIONS), "shown_score")
    )
    ratings = best_ratings(read_table(spark, input_dir, LOG))
    return monitoring.weekly_drift(offers, ratings, settings.monitoring.max_rmse_drift)


def _attribute_adoptions(
    offers: DataFrame, input_dir: str, settings: Settings
) -> DataFrame:
    adoptions = get_adoption_dates(read_table(offers.sparkSession, input_dir, LOG))
    return with_adoption(
        materialise(offers), adoptions, settings.monitoring.attribution_days
    )
