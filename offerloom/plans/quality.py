"""Jobs that run data quality checks on the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import audits, duplicates, profiling
from offerloom.operators.ratings import best_ratings
from offerloom.plans.portfolio import Portfolio
from offerloom.runtime import materialise
from offerloom.sources.schemas import BUREAU, LOG, REGISTRY
from offerloom.sources.tables import read_table

logger = logging.getLogger(__name__)


def raw_data_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the eight plausibility checks on the raw tables and log an overall pass or fail."""
    raw = Portfolio(spark, input_dir)
    checks = materialise(
        audits.run_plausibility_checks(raw.registry, raw.bureau, raw.log, raw.catalogue)
    )
    results = dict(checks.select("check_name", "passed").collect())
    failed_checks = [name for name, passed in results.items() if not passed]
    logger.log(
        logging.WARNING if failed_checks else logging.INFO,
        "%d of %d checks passed. Verdict: %s",
        len(results) - len(failed_checks),
        len(results),
        f"FAIL ({', '.join(failed_checks)})" if failed_checks else "PASS",
    )
    return checks


def dataset_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the raw tables: row counts, missing values, event counts by type and sparsity."""
    raw = Portfolio(spark, input_dir)
    return audits.summarise_dataset(raw.registry, raw.bureau, raw.log, raw.catalogue)


def rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the raw records that violate consistency or referential integrity rules."""
    raw = Portfolio(spark, input_dir)
    violations = materialise(
        audits.rule_violations(raw.registry, raw.bureau, raw.log, raw.catalogue)
    )
    for rule_name, n_records in sorted(
        violations.groupBy("rule_name").count().collect()
    ):
        logger.info("%d records break the rule %s", n_records, rule_name)
    return violations


def numeric_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every numeric measure in the registry, bureau and event log tables."""
    tables = {
        name: read_table(spark, input_dir, name) for name in (REGISTRY, BUREAU, LOG)
    }
    return profiling.profile_numeric_columns(tables)


def missingness_by_record_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise missing values in the registry by record quality grade."""
    return audits.compute_missingness_by_quality(read_table(spark, input_dir, REGISTRY))


def duplicate_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find CRM events that were recorded more than once under different IDs."""
    return duplicates.find_duplicate_events(read_table(spark, input_dir, LOG))


def reregistered_smes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find businesses that re-registered under a new ID and map their IDs to a canonical one."""
    return duplicates.find_duplicate_registrations(Portfolio(spark, input_dir).profiles)


def ratings_by_business(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the ratings of each re-registered business across all of its SME IDs."""
    ratings = best_ratings(read_table(spark, input_dir, LOG))
    return duplicates.merge_ratings_by_business(
        ratings, reregistered_smes(spark, input_dir)
    )
