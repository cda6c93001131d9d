"""K-fold cross-validation of rating models."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, isnotnull, stddev_pop

from offerloom.evaluation.metrics import rating_error_aggregates
from offerloom.models.rating_model import RatingModel
from offerloom.models.training_set import TrainingSet
from offerloom.operators.splits import expand_training_folds, with_fold
from offerloom.runtime import materialise

SUMMARY_COLUMNS = ("rmse_mean", "rmse_std", "mae_mean", "mae_std")


class Folds(NamedTuple):
    """Ratings labelled with their held-out fold, and the ``training`` ratings of all folds."""

    held_out: DataFrame
    training: TrainingSet

    @classmethod
    def of(cls, ratings: DataFrame, n_folds: int) -> "Folds":
        """Assign and prepare the folds once, so that they can be reused across models."""
        held_out = materialise(with_fold(ratings, n_folds))
        return cls(held_out, TrainingSet.of(expand_training_folds(held_out, n_folds)))


def cross_validate(
    folds: Folds, fit: Callable[[TrainingSet], RatingModel]
) -> DataFrame:
    """Return each fold's held-out errors, with their mean and standard deviation across folds.

    ``fit`` is called once, on the training ratings of all folds. Folds with no test ratings or no
    training ratings are omitted.
    """
    predictions = (
        fit(folds.training).narrowed_to(folds.held_out).predict(folds.held_out)
    )
    fold_metrics = (
        predictions.groupBy("fold")
        .agg(count("*").alias("n_test"), *rating_error_aggregates())
        .filter(isnotnull("rmse"))
    )
    summaries = [
        agg_fn(metric) for metric in ("rmse", "mae") for agg_fn in (avg, stddev_pop)
    ]
    summary_cols = [summary.over(Window.partitionBy()) for summary in summaries]
    return fold_metrics.withColumns(dict(zip(SUMMARY_COLUMNS, summary_cols)))
