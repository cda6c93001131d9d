"""Data quality audits for the raw tables: plausibility checks and rule violations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from offerloom.functions.numeric import lookup, fraction_where
from offerloom.operators.features import get_earliest_profiles
from offerloom.operators.joins import join_lookup, salted_join
from offerloom.operators.profiling import aggregate_statistics
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.operators.totals import row_count, sme_count
from offerloom.sources.schemas import BUREAU, CATALOGUE, LOG, REGISTRY

# Exclusive lower and upper bounds for each statistic; None means unbounded.
PLAUSIBLE_RANGES = {
    "revenue_log_mean": (5.5, 9.0),
    "default_rate": (0.12, 0.35),
    "mobile_money": (0.4, 0.85),
    "sparsity": (0.7, 0.97),
    "early_events": (None, 0.05),
    "business_age": (2.0, 12.0),
    "kenya_share": (0.15, 0.3),
}

MISSINGNESS_COLUMNS = (
    "owner_age",
    "years_in_business",
    "annual_revenue_usd",
    "business_expenses_usd",
    "personal_income_usd",
)


def run_plausibility_checks(
    registry: DataFrame, bureau: DataFrame, log: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each check's observed value, bounds and pass/fail result; null values fail.

    In addition to ``PLAUSIBLE_RANGES``, checks that no SME has more products than the catalogue.
    """
    catalogue_size = row_count(catalogue)
    stats_dfs = [
        _compute_registry_stats(registry),
        _compute_bureau_stats(bureau),
        _compute_coverage_stats(log, sme_count(registry) * catalogue_size),
        _compute_timing_stats(log, registry),
    ]
    name, observed, low, high = map(col, ["check_name", "observed", "low", "high"])
    lower_bounds = {check: bounds[0] for check, bounds in PLAUSIBLE_RANGES.items()}
    upper_bounds = {check: bounds[1] for check, bounds in PLAUSIBLE_RANGES.items()}
    within_upper = when(name == "max_products", observed <= high).otherwise(
        observed < high
    )
    return (
        reduce(DataFrame.union, stats_dfs)
        .toDF("check_name", "observed")
        .withColumns(
            {
                "low": lookup(name, lower_bounds),
                "high": lookup(name, upper_bounds, catalogue_size),
            }
        )
        .withColumn(
            "passed",
            observed.isNotNull() & (low.isNull() | (observed > low)) & within_upper,
        )
    )


def _compute_registry_stats(registry: DataFrame) -> DataFrame:
    revenue = col("annual_revenue_usd")
    return aggregate_statistics(
        registry,
        revenue_log_mean=avg(when(revenue > 0, ln(revenue))),
        business_age=avg("years_in_business"),
        kenya_share=avg((col("country") == "Kenya").cast("int")),
    )


def _compute_bureau_stats(bureau: DataFrame) -> DataFrame:
    defaults = col("n_defaults")
    loans = col("n_previous_loans")
    clipped_defaults = when(
        defaults.isNotNull(), least(greatest(defaults, lit(0)), loans)
    )
    return aggregate_statistics(
        bureau,
        default_rate=F.sum(clipped_defaults) / greatest(F.sum(loans), lit(1)),
        mobile_money=fraction_where(col("has_mobile_money") == "Have now"),
    )


def _compute_coverage_stats(log: DataFrame, n_possible_pairs: Column) -> DataFrame:
    products_per_sme = (
        log.select(PAIR_KEYS).dropna().distinct().groupBy("sme_id").count()
    )
    summary = products_per_sme.agg(
        F.sum("count").alias("n_pairs"), F.max("count").alias("most")
    )
    return aggregate_statistics(
        summary.fillna(0, "n_pairs"),
        sparsity=1 - try_divide("n_pairs", n_possible_pairs),
        max_products=col("most"),
    )


def _compute_timing_stats(log: DataFrame, registry: DataFrame) -> DataFrame:
    # Pre-aggregate by day so that high-volume accounts do not skew the join.
    daily_counts = log.groupBy("sme_id", "interaction_date").count()
    early_count = when(col("interaction_date") < col("registration_date"), col("count"))
    return aggregate_statistics(
        daily_counts.join(get_earliest_profiles(registry), "sme_id", "left"),
        early_events=F.sum(early_count.otherwise(0)) / F.sum("count"),
    )


def rule_violations(
    registry: DataFrame, bureau: DataFrame, log: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return one row per raw record and violated rule, with the ``excess`` where applicable."""
    registrations = get_earliest_profiles(registry).select(
        "sme_id", "record_no", "registration_date"
    )
    known_products = catalogue.select("product_id", lit(True).alias("listed"))
    events = salted_join(
        log, registrations, ["sme_id"], salt_by="interaction_id", how="left"
    )
    days_early = datediff("registration_date", "interaction_date")
    violation_dfs = [
        _evaluate_rules(
            registry,
            "record_no",
            expenses_over_revenue=_build_limit_rule(
                "business_expenses_usd", "annual_revenue_usd"
            ),
        ),
        _evaluate_rules(
            bureau,
            "bureau_id",
            defaults_over_loans=_build_limit_rule("n_defaults", "n_previous_loans"),
        ),
        _evaluate_rules(
            join_lookup(
                events, known_products, ["product_id"], "interaction_id", "left"
            ),
            "interaction_id",
            approved_over_requested=_build_limit_rule(
                "amount_approved_usd", "amount_requested_usd"
            ),
            before_registration=(days_early > 0, days_early),
            unknown_sme=(isnotnull("sme_id") & isnull("record_no"), lit(None)),
            unknown_product=(isnotnull("product_id") & isnull("listed"), lit(None)),
        ),
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def _build_limit_rule(value_col: str, limit_col: str) -> tuple[Column, Column]:
    return col(value_col) > col(limit_col), col(value_col).cast("double") - col(
        limit_col
    )


def _evaluate_rules(
    df: DataFrame, id_column: str, **rules: tuple[Column, Column]
) -> DataFrame:
    """Evaluate all ``rules``, each a (violation condition, excess) pair, in one pass over ``df``."""
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            is_violated.alias("broken"),
            excess.cast("double").alias("excess"),
        )
        for name, (is_violated, excess) in rules.items()
    ]
    any_violated = reduce(
        lambda a, b: a | b, [is_violated for is_violated, _ in rules.values()]
    )
    return (
        df.filter(any_violated)
        .select(id_column, "sme_id", inline(array(*rule_results)))
        .filter("broken")
        .select(
            "rule_name",
            col(id_column).cast("string").alias("record_id"),
            "sme_id",
            "excess",
        )
    )


def compute_missingness_by_quality(registry: DataFrame) -> DataFrame:
    """Compute the null count and rate of each of ``MISSINGNESS_COLUMNS`` by ``record_quality``."""
    null_counts = [count_if(isnull(name)).alias(name) for name in MISSINGNESS_COLUMNS]
    return (
        registry.fillna("unknown", "record_quality")
        .groupBy("record_quality")
        .agg(count("*").alias("n_records"), *null_counts)
        .unpivot(
            ["record_quality", "n_records"],
            MISSINGNESS_COLUMNS,
            "column_name",
            "n_missing",
        )
        .select("record_quality", "column_name", "n_records", "n_missing")
        .withColumn("missing_rate", col("n_missing") / col("n_records"))
    )


def summarise_dataset(
    registry: DataFrame, bureau: DataFrame, log: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Summarise the raw tables: sizes, null rates, event type counts and sparsity."""

    def profile_table(
        table_name: str, df: DataFrame, **extra_stats: Column
    ) -> DataFrame:
        size_stats = {"rows": count("*"), "columns": lit(len(df.columns))}
        return add_table_name(
            table_name, aggregate_statistics(df, **size_stats, **extra_stats)
        )

    def add_table_name(table_name: str, stats_df: DataFrame) -> DataFrame:
        return stats_df.select(lit(table_name), "*").toDF(
            "table_name", "statistic", "value"
        )

    null_rates = {
        f"missing_{name}": fraction_where(isnull(name)) for name in MISSINGNESS_COLUMNS
    }
    event_counts = log.groupBy(concat(lit("events_"), "interaction_type")).count()
    stats_dfs = [
        profile_table(REGISTRY, registry, smes=count_distinct("sme_id"), **null_rates),
        profile_table(BUREAU, bureau),
        profile_table(LOG, log),
        add_table_name(LOG, event_counts),
        add_table_name(
            LOG,
            _compute_coverage_stats(log, sme_count(registry) * row_count(catalogue)),
        ),
        profile_table(CATALOGUE, catalogue),
    ]
    return reduce(DataFrame.unionByName, stats_dfs)
