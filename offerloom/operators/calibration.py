"""Portfolio statistics used to calibrate assumptions about SMEs and credit risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    least,
    lit,
    ln,
    stddev_samp,
    try_divide,
    when,
)

from offerloom.functions.numeric import fraction_where
from offerloom.operators.profiling import aggregate_statistics
from offerloom.operators.quantiles import compute_global_quantiles
from offerloom.operators.totals import share_of_total

MIN_PLAUSIBLE_REVENUE_USD = 100
MAX_EXPENSE_RATIO = 2.0
CARD_UNITS_PER_USD = 30
DAYS_PER_MONTH = 30
MAX_DELAY_DAYS = 180
MAX_DELAY_CODE = 8


def compute_calibration_statistics(
    registry: DataFrame, bureau: DataFrame, card_accounts: DataFrame
) -> DataFrame:
    """Compute age, revenue, expense, informal finance, default and credit limit statistics.

    Each table is aggregated in one pass; revenue quartiles are computed separately.
    """
    revenue = col("annual_revenue_usd")
    expenses = col("business_expenses_usd")
    plausible_revenue = when(revenue > MIN_PLAUSIBLE_REVENUE_USD, revenue)
    capped_ratio = least(try_divide(expenses, revenue), lit(MAX_EXPENSE_RATIO))
    limit = col("credit_limit")

    registry_stats = aggregate_statistics(
        registry,
        **_mean_and_stddev("age", col("years_in_business")),
        age_missing=fraction_where(isnull("years_in_business")),
        **_mean_and_stddev("owner_age", col("owner_age")),
        revenue_missing=fraction_where(revenue.isNull()),
        **_mean_and_stddev("revenue_log", ln(plausible_revenue)),
        **_mean_and_stddev(
            "expense_ratio", when((revenue > 0) & (expenses > 0), capped_ratio)
        ),
        tax_share=fraction_where(col("registered_with_tax") == "Yes"),
    )
    probabilities = {"revenue_p25": 0.25, "revenue_p50": 0.5, "revenue_p75": 0.75}
    quartiles = compute_global_quantiles(registry, plausible_revenue, probabilities)
    bureau_stats = aggregate_statistics(
        bureau,
        informal_lender_share=_usage_share("uses_informal_lender"),
        family_savings_share=_usage_share("uses_friends_family_savings"),
    )
    card_stats = aggregate_statistics(
        card_accounts,
        card_default_rate=avg("defaulted_next_month"),
        **_mean_and_stddev(
            "limit_log", when(limit > 0, ln(limit / CARD_UNITS_PER_USD))
        ),
    )
    quartile_stats = quartiles.unpivot([], list(probabilities), "statistic", "value")
    return registry_stats.union(quartile_stats).union(bureau_stats).union(card_stats)


def _mean_and_stddev(prefix: str, value: Column) -> dict[str, Column]:
    return {f"{prefix}_mean": avg(value), f"{prefix}_std": stddev_samp(value)}


def _usage_share(col_name: str) -> Column:
    return fraction_where(col(col_name).isin("Yes", "Sometimes"))


def compute_delay_distribution(card_accounts: DataFrame) -> DataFrame:
    """Compute the account share, default rate and days of delay for each repayment code."""
    code = col("delay_code")
    delay_days = least(code * DAYS_PER_MONTH, lit(MAX_DELAY_DAYS))
    return (
        card_accounts.filter(code.isNotNull())
        .groupBy(code)
        .agg(
            count("*").alias("n_accounts"),
            avg("defaulted_next_month").alias("default_rate"),
        )
        .select(
            code,
            when(code.between(1, MAX_DELAY_CODE), delay_days)
            .otherwise(0)
            .alias("delay_days"),
            "n_accounts",
            share_of_total("n_accounts").alias("share"),
            "default_rate",
        )
    )
