"""Production monitoring: experiment arms, weekly precision, click-through rate and drift."""

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    try_divide,
    when,
)

from offerloom.evaluation.metrics import rating_error_aggregates
from offerloom.functions.dates import week_start
from offerloom.functions.hashing import HASH_NUMBER_RANGE, md5_hash_number
from offerloom.operators.joins import salted_join
from offerloom.operators.ratings import PAIR_KEYS

CONTROL_ARM = "popularity"

# The share of SMEs in each arm of the experiment.
ARM_SHARES = {"popularity": 0.2, "hybrid": 0.6, "cold_start": 0.2}


def assign_arms(smes: DataFrame, experiment_name: str) -> DataFrame:
    """Assign each SME to an arm deterministically, by hashing its id and the experiment name."""
    hash_fraction = md5_hash_number(lit(experiment_name), "sme_id") / HASH_NUMBER_RANGE
    *thresholds, _ = accumulate(ARM_SHARES.values())
    arm_index = sum((col("draw") >= threshold).cast("int") for threshold in thresholds)
    hashed_smes = smes.select("sme_id").distinct().withColumn("draw", hash_fraction)
    return hashed_smes.select("sme_id", lit(list(ARM_SHARES))[arm_index].alias("arm"))


def compute_adoption_lift(attributed_offers: DataFrame) -> DataFrame:
    """Compute each strategy's share of SMEs with a converted offer, and its lift over control."""
    per_sme = attributed_offers.groupBy("strategy", "sme_id").agg(
        count("*").alias("n_offers"), count("adopted_on").alias("n_converted")
    )
    per_arm = per_sme.groupBy("strategy").agg(
        F.sum("n_offers").alias("n_offers"),
        F.sum("n_converted").alias("n_converted_offers"),
        count("*").alias("n_smes"),
        count_if(col("n_converted") > 0).alias("n_converted_smes"),
    )
    rates = per_arm.withColumn("adoption_rate", col("n_converted_smes") / col("n_smes"))
    return rates.withColumn(
        "lift", try_divide("adoption_rate", _control_value("adoption_rate"))
    )


def weekly_precision(
    attributed_offers: DataFrame, k: int, target_lift: float
) -> DataFrame:
    """Compute weekly precision of offers in the top ``k`` slots, and whether it beats the target.

    The target is ``target_lift`` times the control's precision, compared as exact fractions.
    """
    precision_col = f"precision_at_{k}"
    weekly = (
        attributed_offers.groupBy(_week_shown(), "strategy")
        .agg(
            count_distinct("list_id").alias("n_lists"),
            count("adopted_on").alias("n_hits"),
        )
        .withColumn(precision_col, col("n_hits") / (k * col("n_lists")))
    )
    lift = Fraction(str(target_lift))
    n_hits, n_lists = (
        col(name).cast("decimal(19, 0)") for name in ("n_hits", "n_lists")
    )
    scaled_actual = n_hits * _control_value("n_lists", "week_start") * lift.denominator
    scaled_target = n_lists * _control_value("n_hits", "week_start") * lift.numerator
    return weekly.withColumns(
        {
            "baseline_precision": _control_value(precision_col, "week_start"),
            "on_target": scaled_actual > scaled_target,
        }
    )


def weekly_drift(offers: DataFrame, ratings: DataFrame, max_drift: float) -> DataFrame:
    """Compute weekly error of shown scores against actual ratings, and flag drift from week one."""
    scored_offers = offers.filter(isnotnull("shown_score"))
    return (
        salted_join(scored_offers, ratings, PAIR_KEYS, salt_by="offer_id")
        .groupBy(_week_shown())
        .agg(count("*").alias("n_offers"), *rating_error_aggregates("shown_score"))
        .withColumn("baseline_rmse", first("rmse").over(Window.orderBy("week_start")))
        .withColumn(
            "needs_refit", F.abs(col("rmse") - col("baseline_rmse")) > max_drift
        )
    )


def weekly_click_through(offers: DataFrame) -> DataFrame:
    """Compute weekly offers, clicks and click rate per strategy; supports streaming input."""
    return (
        offers.groupBy(_week_shown(), "strategy")
        .agg(count("*").alias("n_offers"), count_if("clicked").alias("n_clicks"))
        .withColumn("click_rate", col("n_clicks") / col("n_offers"))
    )


def _week_shown() -> Column:
    return week_start(col("shown_on")).alias("week_start")


def _control_value(column: str, *partition_cols: str) -> Column:
    """Return the control arm's value of ``column`` on every row of the window partition."""
    value = when(col("strategy") == CONTROL_ARM, col(column))
    return F.max(value).over(Window.partitionBy(*partition_cols))
