"""Model registry for versions, aliases, saved models and run history."""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_remove,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    when,
)
from pyspark.sql.types import StructType

from offerloom.models.factors import load_rating_model
from offerloom.models.neural import NEURAL_MODEL_NAME, NeuralModel
from offerloom.models.rating_model import RatingModel
from offerloom.operators.ranking import top_n_per_key
from offerloom.runtime import create_small_df
from offerloom.sources.store import Store
from offerloom.sources.validation import InvalidInput

CHAMPION, CHALLENGER = "champion", "challenger"
METRICS = ("rmse", "mae")

_VERSION_SCHEMA = """
    run_id string, model_name string, version_no int, algorithm_name string,
    created_at timestamp_ntz, rmse double, mae double, aliases array<string>"""
_RUN_SCHEMA = """
    run_id string, run_name string, finished_at timestamp_ntz, parameters string,
    metrics array<struct<name: string, step: int, value: double>>"""

Model = RatingModel | NeuralModel


class Run(NamedTuple):
    """A run's parameters and metrics; each metric is a (name, step or None, value) tuple."""

    name: str
    parameters: Mapping
    metrics: Sequence[tuple[str, int | None, float | None]]

    def summary(self) -> dict[str, float | None]:
        """Return the run-level metrics, i.e. those without a step."""
        return {name: value for name, step, value in self.metrics if step is None}


class ModelRegistry:
    """Stores model versions and aliases in one table, so that every update is a single write.

    A model is saved before its version is recorded, so an interrupted run never leaves a version
    pointing to an incomplete model.
    """

    def __init__(self, store: Store):
        self._store = store.inside("registry")
        self._table = self._store.table("model_versions")

    def versions(self) -> DataFrame:
        """Return all versions of all models, each with its ``aliases``."""
        if not self._table.exists():
            return create_small_df(self._store.spark, [], _VERSION_SCHEMA)
        return self._table.read()

    def start_from(self, legacy_versions: DataFrame) -> None:
        """Seed a new registry with ``legacy_versions``; an existing registry is left unchanged."""
        imported = legacy_versions.withColumn(
            "aliases", array_compact(array("current_alias"))
        )
        self._table.start_with(
            imported.select(StructType.fromDDL(_VERSION_SCHEMA).names)
        )

    def register(
        self,
        model_name: str,
        model: Model,
        rmse: float | None = None,
        mae: float | None = None,
    ) -> int:
        """Save ``model`` as the next version of ``model_name`` and return the version number."""
        run_id = _new_run_id()
        model.save(self._model_store(run_id))
        versions = self.versions()
        latest = versions.filter(col("model_name") == model_name).agg(
            F.max("version_no")
        )
        version_no = (latest.first()[0] or 0) + 1
        row = (
            run_id,
            model_name,
            version_no,
            model.algorithm,
            _utc_now(),
            rmse,
            mae,
            [],
        )
        self._table.replace(
            versions.union(create_small_df(self._store.spark, [row], _VERSION_SCHEMA))
        )
        return version_no

    def promote(
        self, metric: str, lower_is_better: bool, model_name: str | None = None
    ) -> None:
        """Promote the version with the best ``metric`` to champion, for one model or for all.

        The latest version is chosen on ties and for models that never logged the metric.
        """
        if metric not in METRICS:
            raise InvalidInput(
                f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}"
            )
        metric_order = (asc_nulls_last if lower_is_better else desc_nulls_last)(metric)
        order_by = [metric_order, desc("version_no"), "run_id"]
        ranked = top_n_per_key(self.versions(), ["model_name"], order_by, None)
        promoted = _assign_alias(ranked, model_name, CHAMPION, col("rank") == 1)
        self._table.replace(promoted.drop("rank"))

    def set_alias(self, model_name: str, alias: str, version_no: int) -> None:
        """Reassign an alias, such as champion or challenger, to the given version."""
        self._find(model_name, version_no)
        is_target = col("version_no") == version_no
        self._table.replace(
            _assign_alias(self.versions(), model_name, alias, is_target)
        )

    def remove_alias(self, model_name: str, alias: str) -> None:
        self._table.replace(
            _assign_alias(self.versions(), model_name, alias, lit(False))
        )

    def version_of(self, model_name: str, alias: str) -> int:
        """Return the version number that ``alias`` points to."""
        return self._find(model_name, alias).version_no

    def can_load(self, model_name: str, alias_or_version: str | int = CHAMPION) -> bool:
        """Return whether the version exists and has a saved model; imported versions have none."""
        try:
            return self._model_store(
                self._find(model_name, alias_or_version).run_id
            ).exists()
        except LookupError:
            return False

    def load(self, model_name: str, alias_or_version: str | int = CHAMPION) -> Model:
        """Load a saved model by alias or version number."""
        version = self._find(model_name, alias_or_version)
        loader = (
            NeuralModel.load
            if version.algorithm_name == NEURAL_MODEL_NAME
            else load_rating_model
        )
        return loader(self._model_store(version.run_id))

    def record_runs(self, *runs: Run) -> None:
        """Add training or evaluation runs to the run log."""
        rows = [
            (
                _new_run_id(),
                run.name,
                _utc_now(),
                json.dumps(run.parameters),
                list(run.metrics),
            )
            for run in runs
        ]
        self._store.table("runs", ["run_id"]).upsert(
            create_small_df(self._store.spark, rows, _RUN_SCHEMA)
        )

    def runs(self) -> DataFrame:
        """Return the run log, with each run's parameters as JSON."""
        return self._store.read("runs")

    def _model_store(self, run_id: str) -> Store:
        return self._store.inside(f"models/{run_id}")

    def _find(self, model_name: str, alias_or_version: str | int) -> Row:
        is_alias = isinstance(alias_or_version, str)
        condition = (
            array_contains("aliases", alias_or_version)
            if is_alias
            else col("version_no") == alias_or_version
        )
        matches = self.versions().filter((col("model_name") == model_name) & condition)
        version = matches.orderBy(desc("version_no")).first()
        if version is None:
            raise LookupError(
                f"Model {model_name!r} has no version {alias_or_version!r}"
            )
        return version


def _assign_alias(
    versions: DataFrame, model_name: str | None, alias: str, is_target: Column
) -> DataFrame:
    other_aliases = array_remove("aliases", alias)
    new_aliases = when(is_target, array_append(other_aliases, alias)).otherwise(
        other_aliases
    )
    if model_name is not None:
        new_aliases = when(col("model_name") == model_name, new_aliases).otherwise(
            col("aliases")
        )
    return versions.withColumn("aliases", new_aliases)


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
