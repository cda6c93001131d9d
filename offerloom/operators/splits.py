"""Deterministic train/test splits and folds, independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    substring,
    when,
)

from offerloom.functions.hashing import md5_hash, md5_hash_number
from offerloom.functions.numeric import decimal_literal, fraction_where
from offerloom.operators.joins import join_lookup
from offerloom.operators.quantiles import get_rows_at_positions
from offerloom.operators.ranking import SortOrder
from offerloom.operators.ratings import PAIR_KEYS
from offerloom.runtime import get_task_count

TRAIN = "train"
TEST = "test"


def side(split_df: DataFrame, label: str) -> DataFrame:
    """Return the ratings with the given split label (train or test)."""
    return split_df.filter(col("split") == label).drop("split")


def stratified_split(ratings_df: DataFrame, test_fraction: float) -> DataFrame:
    """Hold out ``test_fraction`` of each product's ratings, rounded up, taking the lowest hashes.

    Ranking within a product would put all ratings of a popular product in one task. Instead, only
    each product's cutoff hash is computed, then joined back to label the ratings.
    """
    hashed_df = ratings_df.withColumn("ticket", md5_hash(*PAIR_KEYS))
    order_by = ["ticket", "sme_id"]
    # Use enough buckets that the one to be sorted is no larger than one task's share of the ratings.
    prefix_length = max(
        2, math.ceil(math.log(get_task_count(ratings_df.sparkSession), 16))
    )
    last_test_rows_df = get_rows_at_positions(
        hashed_df,
        "product_id",
        order_by,
        bucket=substring("ticket", 1, prefix_length),
        positions=lambda n: array(
            ceil(n * decimal_literal(test_fraction)).cast("long")
        ),
    )
    cutoffs_df = last_test_rows_df.select(
        "product_id", struct(*order_by).alias("cutoff")
    )
    return join_lookup(hashed_df, cutoffs_df, ["product_id"], "sme_id", "left").select(
        *ratings_df.columns, _split_label(struct(*order_by) <= col("cutoff"))
    )


def count_split_by_product(split_df: DataFrame) -> DataFrame:
    """Return the train count, test count and test fraction of each product's ratings."""
    return split_df.groupBy("product_id").agg(
        count_if(col("split") == TRAIN).alias("n_train"),
        count_if(col("split") == TEST).alias("n_test"),
        fraction_where(col("split") == TEST).alias("test_share"),
    )


def random_holdout(ratings_df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Hold out a pseudo-random fraction of each SME's ratings."""
    return _hold_out_first(
        ratings_df, [md5_hash(lit(seed), *PAIR_KEYS), "product_id"], test_fraction
    )


def latest_holdout(dated_ratings_df: DataFrame, test_fraction: float) -> DataFrame:
    """Hold out the most recent fraction of each SME's ratings, by ``last_date``."""
    newest_first = [desc_nulls_last("last_date"), "product_id"]
    return _hold_out_first(dated_ratings_df, newest_first, test_fraction).drop(
        "n_ratings", "n_test"
    )


def with_fold(ratings_df: DataFrame, n_folds: int) -> DataFrame:
    """Add the cross-validation ``fold`` in which each rating is held out."""
    return ratings_df.withColumn(
        "fold", (md5_hash_number(*PAIR_KEYS) % n_folds).cast("int")
    )


def expand_training_folds(folds_df: DataFrame, n_folds: int) -> DataFrame:
    """Replicate each rating for every fold that trains on it, so all folds can be fitted together."""
    training_folds = array_remove(lit(list(range(n_folds))), col("fold"))
    return folds_df.withColumn("fold", explode(training_folds))


def _hold_out_first(
    ratings_df: DataFrame, order_by: SortOrder, test_fraction: float
) -> DataFrame:
    """Hold out each SME's first ratings in sort order: at least one, unless none would remain to train on."""
    sme_window = Window.partitionBy("sme_id")
    n_ratings = col("n_ratings")
    target_n_test = greatest(
        lit(1), floor(n_ratings * decimal_literal(test_fraction)).cast("int")
    )
    row_number = F.row_number().over(sme_window.orderBy(*order_by))
    return (
        ratings_df.withColumn("n_ratings", count("*").over(sme_window).cast("int"))
        .withColumn("n_test", least(target_n_test, n_ratings - 1))
        .select("*", _split_label(row_number <= col("n_test")))
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN).alias("split")
