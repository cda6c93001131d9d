"""Descriptive statistics for registered SMEs: country, sector, revenue and financial inclusion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    least,
    lit,
    log10,
    lower,
    stddev_samp,
    when,
)

from offerloom.functions.numeric import flag, null_to_zero, fraction_where
from offerloom.functions.text import format_display_label
from offerloom.operators.joins import broadcast_if_small
from offerloom.operators.quantiles import (
    compute_exact_quantiles,
    compute_global_quantiles,
)
from offerloom.operators.ranking import top_n_per_key

WHISKER_IQR_MULTIPLIER = 1.5


def log_revenue() -> Column:
    """Return the base-10 logarithm of revenue, clipping values below 1 USD to 1."""
    revenue = col("annual_revenue_usd")
    return log10(when(revenue < 1, 1.0).otherwise(revenue))


def value_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each attribute, with share and rank within the attribute."""
    counts = (
        df.unpivot([], list(attributes), "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .agg(count("*").alias("n_records"))
    )
    share = col("n_records") / F.sum("n_records").over(Window.partitionBy("attribute"))
    order_by = [desc("n_records"), "value"]
    return top_n_per_key(
        counts.withColumn("share", share), ["attribute"], order_by, None
    )


def compute_category_distribution(registry: DataFrame) -> DataFrame:
    """Count registry rows per country and per sector, with ranks, shares and display labels."""
    value = col("value")
    label = when(col("attribute") == "sector", format_display_label(value)).otherwise(
        value
    )
    return value_counts(registry, ["country", "sector"]).select(
        "attribute", value, label.alias("label"), "n_records", "share", "rank"
    )


def compute_financial_inclusion(
    bureau: DataFrame, profiles: DataFrame, n_countries: int
) -> DataFrame:
    """Compute bank account and mobile money usage (%) for the top countries by bureau records."""

    def percent_having(status_col: str) -> Column:
        return 100 * fraction_where(lower(status_col) == "have now")

    country_stats = (
        bureau.join(profiles.select("sme_id", "country").dropna(), "sme_id")
        .groupBy("country")
        .agg(
            count("*").alias("n_records"),
            percent_having("has_bank_account").alias("bank_pct"),
            percent_having("has_mobile_money").alias("mobile_money_pct"),
        )
    )
    top_countries = top_n_per_key(
        country_stats, [], [desc("n_records"), "country"], n_countries
    )
    return top_countries.select(
        "country", "rank", "n_records", "bank_pct", "mobile_money_pct"
    )


def compute_revenue_by_sector(profiles: DataFrame) -> DataFrame:
    """Rank sectors by exact median revenue, and include the mean and standard deviation."""
    revenue_col = "annual_revenue_usd"
    profiles_with_sector = profiles.filter(isnotnull("sector"))
    sector_stats = profiles_with_sector.groupBy("sector").agg(
        count("*").alias("n_smes"),
        count(revenue_col).alias("n_revenues"),
        avg(revenue_col).alias("mean_revenue"),
        stddev_samp(revenue_col).alias("std_revenue"),
    )
    medians = compute_exact_quantiles(
        profiles_with_sector, "sector", revenue_col, {"median_revenue": 0.5}
    )
    order_by = [F.round("median_revenue", 6).desc_nulls_last(), "sector"]
    return top_n_per_key(
        sector_stats.join(medians, "sector", "left"), [], order_by, None
    ).select(
        "sector",
        "n_smes",
        "n_revenues",
        "median_revenue",
        "mean_revenue",
        "std_revenue",
        "rank",
    )


def compute_revenue_histogram(registry: DataFrame, n_bins: int) -> DataFrame:
    """Compute an equal-width log revenue histogram, including empty bins and revenue quartiles."""
    log_revenues = registry.select(log_revenue().alias("x")).dropna()
    x = col("x")
    low, high = log_revenues.agg(F.min(x), F.max(x)).first()
    bins = registry.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    if low == high:
        midpoint = low or 0.0
        low, high = midpoint - 0.5, midpoint + 0.5
    bin_width = (high - low) / n_bins

    def bin_edge(index: Column) -> Column:
        return when(index == n_bins, high).otherwise(low + index * bin_width)

    # Floating-point division can be off by one bin at a boundary, so correct against the edges.
    approx_index = floor((x - low) / bin_width)
    index = (
        approx_index
        - flag(x < bin_edge(approx_index))
        + flag(x >= bin_edge(approx_index + 1))
    )
    counts = log_revenues.groupBy(least(index, lit(n_bins - 1)).alias("id")).count()
    probabilities = {"q1_usd": 0.25, "median_usd": 0.5, "q3_usd": 0.75}
    quartiles = compute_global_quantiles(
        registry, col("annual_revenue_usd"), probabilities
    ).first()
    return bins.join(counts, "id", "left").select(
        (col("id") + 1).cast("int").alias("bin_no"),
        bin_edge(col("id")).alias("log_low"),
        bin_edge(col("id") + 1).alias("log_high"),
        null_to_zero("count").alias("n_records"),
        *[lit(quartiles[name]).cast("double").alias(name) for name in probabilities],
    )


def compute_revenue_box_plots(registry: DataFrame, n_sectors: int) -> DataFrame:
    """Compute log revenue quartiles, whiskers and outlier counts for the top sectors by row count."""
    sector_counts = registry.filter(isnotnull("sector")).groupBy("sector").count()
    top_sectors = (
        sector_counts.orderBy(desc("count"), "sector").limit(n_sectors).select("sector")
    )
    log_revenues = registry.select("sector", log_revenue().alias("x"))
    log_revenues = log_revenues.join(broadcast_if_small(top_sectors), "sector")
    quartiles = compute_exact_quantiles(
        log_revenues, "sector", "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )

    x, q1, q3 = col("x"), col("q1"), col("q3")
    is_inlier = x.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    whisker_aggs = {
        "whisker_low": F.min(when(is_inlier, x)),
        "whisker_high": F.max(when(is_inlier, x)),
        "n_outliers": count_if(~is_inlier),
    }
    return (
        log_revenues.join(broadcast_if_small(quartiles), "sector", "left")
        .groupBy(quartiles.columns)
        .agg(
            count(x).alias("n_revenues"),
            *[expr.alias(name) for name, expr in whisker_aggs.items()],
        )
        .select("sector", "n_revenues", "q1", "q2", "q3", *whisker_aggs)
    )
