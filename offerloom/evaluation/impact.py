"""Estimates of lift, extra conversions and revenue, based on measured precision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, row_number, when

from offerloom.operators.catalogue import with_product_details
from offerloom.operators.ranking import top_n_per_key
from offerloom.operators.totals import scalar
from offerloom.settings import BusinessAssumptions

MONTHS_PER_YEAR = 12

# Avoids division by zero when the baseline metric is 0.
EPSILON = 1e-9


def compute_lift_over_popularity(
    comparison: DataFrame, tie_break_order: Sequence[str]
) -> DataFrame:
    """Compute each model's percentage gain over the popularity baseline at k = 3.

    ``is_best`` flags the model with the most hits; ties go to the first in ``tie_break_order``.
    """

    def gain_pct(metric: str) -> Column:
        baseline = _model_metric("popularity", metric).over(Window.partitionBy())
        return 100 * (col(metric) - baseline) / (baseline + EPSILON)

    n_hits = F.round(col("precision_at_k") * col("k") * col("n_smes"))
    tie_breaker = array_position(lit(list(tie_break_order)), col("model_name"))
    rank = row_number().over(Window.orderBy(n_hits.desc_nulls_last(), tie_breaker))
    return comparison.filter(col("k") == 3).select(
        "model_name",
        col("precision_at_k").alias("precision_at_3"),
        col("ndcg_at_k").alias("ndcg_at_3"),
        gain_pct("precision_at_k").alias("precision_gain_pct"),
        gain_pct("ndcg_at_k").alias("ndcg_gain_pct"),
        (rank == 1).alias("is_best"),
    )


def estimate_business_impact(
    gains: DataFrame, n_smes: Column, assumptions: BusinessAssumptions
) -> DataFrame:
    """Return one row with the best model and the hybrid's extra conversions and fee revenue."""

    def best_model_value(column: str) -> Column:
        return F.max(when(col("is_best"), col(column)))

    hybrid, baseline = (
        _model_metric(name, "precision_at_3") for name in ("hybrid", "popularity")
    )
    summary = gains.agg(
        best_model_value("model_name").alias("best_model"),
        best_model_value("precision_at_3").alias("precision_at_3"),
        best_model_value("ndcg_at_3").alias("ndcg_at_3"),
        (hybrid / (baseline + EPSILON)).alias("lift"),
    )
    baseline_conversions = (
        col("n_smes") * assumptions.monthly_active_share * assumptions.conversion_rate
    )
    extra_conversions = baseline_conversions * (col("lift") - 1)
    extra_revenue = (
        extra_conversions * assumptions.average_product_value_usd * assumptions.fee_rate
    )
    return summary.withColumn("n_smes", n_smes).withColumns(
        {
            "extra_conversions_monthly": extra_conversions,
            "extra_revenue_monthly_usd": extra_revenue,
            "extra_revenue_annual_usd": extra_revenue * MONTHS_PER_YEAR,
        }
    )


def revenue_by_product(
    impact: DataFrame, economics: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Allocate the extra conversions across the product mix and rank products by annual revenue."""
    extra_conversions = scalar(impact, F.max("extra_conversions_monthly"))
    revenue_per_conversion = col("avg_value_usd") * col("fee_rate") * col("mix_weight")
    products = with_product_details(economics, catalogue).select(
        "product_id",
        "product_name",
        (MONTHS_PER_YEAR * revenue_per_conversion * extra_conversions).alias(
            "annual_revenue_usd"
        ),
    )
    order = [F.round("annual_revenue_usd", 6).desc_nulls_last(), "product_id"]
    total_revenue = F.sum("annual_revenue_usd").over(Window.partitionBy())
    return top_n_per_key(products, [], order, None).withColumn(
        "total_revenue_usd", total_revenue
    )


def _model_metric(model_name: str, column: str) -> Column:
    return F.max(when(col("model_name") == model_name, col(column)))
