"""Document quality by co-training: two classifiers teach each other from unlabelled documents."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    exp,
    lit,
    when,
    xxhash64,
)

from offerloom.functions.arrays import cross_entropy, sigmoid, to_numpy
from offerloom.llm.batches import portions
from offerloom.llm.documents import document_key, text_or_empty, replicate_documents
from offerloom.llm.quality_views import (
    extract_content_features,
    decode_features,
    extract_metadata_features,
)
from offerloom.llm.staging import materialise_compacted
from offerloom.operators.totals import FAN_IN

CONTENT_VIEW = "content"
METADATA_VIEW = "metadata"
OTHER_VIEW = {CONTENT_VIEW: METADATA_VIEW, METADATA_VIEW: CONTENT_VIEW}

BATCH_BYTES = 2**20

# Of each class of labelled rows, one in this many is held out to calibrate the views.
_HOLDOUT_STRIDE = 4
_MAX_NEWTON_STEPS = 30
_ROWS_PER_BATCH = 1_024
_PSEUDO_LABEL_SCHEMA = (
    "pupil string, label int, margin double, text_hash long, features binary"
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """How the views are trained.

    The models are fitted on at most ``max_labelled`` labelled rows, drawn by hash. In each of
    ``n_exchanges``, each view scores every unlabelled document and hands the other view up to
    ``per_exchange`` of those it is surest of, if it gives them at least ``confidence``.
    """

    max_labelled: int = 20_000
    n_exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.95
    penalty: float = 0.02
    threshold: float = 0.5


@dataclass(frozen=True)
class Logistic:
    """A linear model of log-odds."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimise the cross-entropy plus a ridge ``penalty`` by damped Newton steps."""
        design = np.column_stack([features, np.ones(len(features))])
        ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

        def loss(candidate: np.ndarray) -> float:
            return (
                cross_entropy(design @ candidate, targets).sum()
                + ridge @ candidate**2 / 2
            )

        fitted = np.zeros(len(ridge))
        for _ in range(_MAX_NEWTON_STEPS):
            chances = sigmoid(design @ fitted)
            gradient = design.T @ (chances - targets) + ridge * fitted
            hessian = np.diag(ridge)
            for start in range(0, len(design), _ROWS_PER_BATCH):
                rows = slice(start, start + _ROWS_PER_BATCH)
                scaled = (
                    design[rows] * np.sqrt(chances[rows] * (1 - chances[rows]))[:, None]
                )
                hessian += scaled.T @ scaled
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-4:
                break
            while loss(fitted - step) > loss(fitted):
                step /= 2
            fitted -= step
        return cls(fitted[:-1], fitted[-1])

    def log_odds(self, view: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The log-odds of each document of a view, the same wherever in a batch it stands."""
        return np.einsum("df,f->d", decode_features(view), self.weights) + self.bias

    def calibrated(self, view: pa.ChunkedArray, labels: np.ndarray) -> "Logistic":
        """This model rescaled by Platt's method on rows that it was not fitted on."""
        n_good, n_bad = labels.sum(), (1 - labels).sum()
        targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
        scale = Logistic.fit(self.log_odds(view)[:, None], targets, 1e-6)
        return Logistic(
            self.weights * scale.weights, self.bias * scale.weights[0] + scale.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the log-odds of a good label, and the rows exchanged."""

    views: dict[str, Logistic]
    prior: float
    n_pseudo_labels: int

    def log_odds(self, view: str) -> Column:
        """One view's log-odds that a document is good."""
        classifier = self.views[view]

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(classifier.log_odds(features))

        return score(view)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text, lang, source) after co-training on them.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; other values are ignored, and of conflicting
    labels 0 counts. Returns ``doc_id``, the chance of being good by each view (``content_score``,
    ``metadata_score``) and by both (``score``), ``kept`` and ``document``.

    Null text, language or source count as empty. A blank text scores 0, a text of any length is
    read whole, repeated rows score alike, and an empty table gives no rows. Without labels of both
    classes nothing can be learnt, and every text that is not blank scores 1.
    """
    views = build_labelled_views(documents, labels)
    model = co_train(views, settings)
    odds = {
        view: model.log_odds(view) if model else lit(math.inf) for view in OTHER_VIEW
    }
    # Given the class, the views count as independent witnesses, so the prior enters only once.
    both = col(CONTENT_VIEW) + col(METADATA_VIEW) - (model.prior if model else 0.0)

    def chance(log_odds: Column) -> Column:
        return when(col("is_blank"), 0.0).otherwise(1 / (1 + exp(-log_odds)))

    return views.withColumns(odds).select(
        "document.doc_id",
        chance(col(CONTENT_VIEW)).alias("content_score"),
        chance(col(METADATA_VIEW)).alias("metadata_score"),
        chance(both).alias("score"),
        (chance(both) >= settings.threshold).alias("kept"),
        "document",
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """The rows, with all their columns, of the documents that ``score_quality`` keeps."""
    scores = score_quality(documents, labels, settings)
    plan = scores.groupBy("document").agg(
        count("*").alias("repeats"),
        when(bool_or("kept"), count("*")).otherwise(0).alias("copies"),
    )
    return replicate_documents(documents, plan)


def build_labelled_views(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Both views of every row and its ``label``, if any: the only pass over the texts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "document": part["document"],
                        "is_blank": pc.equal(
                            pc.ascii_trim_whitespace(part["text"]), ""
                        ),
                        CONTENT_VIEW: extract_content_features(part["text"]),
                        METADATA_VIEW: extract_metadata_features(
                            part["text"], part["source"], part["lang"]
                        ),
                    }
                )

    filled = [text_or_empty(name).alias(name) for name in ("text", "source", "lang")]
    texts = documents.select(document_key(), *filled)
    key = texts.schema["document"].dataType.simpleString()
    schema = f"document {key}, is_blank boolean, {CONTENT_VIEW} binary, {METADATA_VIEW} binary"
    known = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy("doc_id")
    known = known.agg(F.min("quality").cast("int").alias("label"))
    is_labelled = col("document.doc_id") == col("doc_id")
    views = texts.mapInArrow(describe, schema).join(known, is_labelled, "left")
    return materialise_compacted(views.drop("doc_id"), like=documents)


def co_train(views: DataFrame, settings: CoTrainingConfig) -> QualityModel | None:
    """Fit, exchange and calibrate on ``labelled_views``; None unless both classes are labelled."""
    views = views.filter("NOT is_blank")
    sample = _sample_labelled_rows(views, settings.max_labelled)
    labels = to_numpy(sample["label"])
    if len(set(labels)) < 2:
        return None
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(labels == label)[_HOLDOUT_STRIDE - 1 :: _HOLDOUT_STRIDE]
        ] = True
    taught = sample.filter(~held_out)
    lessons = {
        view: pa.table({"features": taught[view], "label": taught["label"]})
        for view in OTHER_VIEW
    }

    def fit(view: str) -> Logistic:
        features, targets = lessons[view].columns
        return Logistic.fit(
            decode_features(features), to_numpy(targets), settings.penalty
        )

    models = {view: fit(view) for view in OTHER_VIEW}
    # Nominees keep the balance of the classes, and never outnumber the true labels.
    shares = np.bincount(labels) / len(labels)
    quotas = (
        np.ceil(shares * min(settings.per_exchange, taught.num_rows))
        .astype(int)
        .tolist()
    )
    exchanged = np.zeros(0, np.int64)
    for _ in range(settings.n_exchanges):
        nominees = _propose_pseudo_labels(
            views, models, quotas, exchanged, settings.confidence
        )
        if not nominees.num_rows:
            break
        exchanged = np.append(exchanged, to_numpy(nominees["text_hash"]))
        for view, rows in lessons.items():
            received = nominees.filter(pc.field("pupil") == view).select(
                rows.schema.names
            )
            lessons[view] = pa.concat_tables([rows, received.cast(rows.schema)])
            models[view] = fit(view)
    if len(set(labels[held_out])) == 2:
        models = {
            view: model.calibrated(sample[view].filter(held_out), labels[held_out])
            for view, model in models.items()
        }
    return QualityModel(models, math.log(shares[1] / shares[0]), len(exchanged))


def _sample_labelled_rows(views: DataFrame, max_rows: int) -> pa.Table:
    labelled = views.filter("label IS NOT NULL").withColumn(
        "ticket", xxhash64("document")
    )
    share = max_rows / max(labelled.count(), 1)
    drawn = labelled.filter(col("ticket") / 2.0**64 + 0.5 <= share)
    return (
        drawn.orderBy("ticket")
        .limit(max_rows)
        .select(CONTENT_VIEW, METADATA_VIEW, "label")
        .toArrow()
    )


def _propose_pseudo_labels(
    views: DataFrame,
    models: dict[str, Logistic],
    quotas: list[int],
    exchanged: np.ndarray,
    confidence: float,
) -> pa.Table:
    """The unlabelled texts that each view is surest of, with the features of the other view."""

    def nominate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_fresh = ~np.isin(to_numpy(batch["text_hash"]), exchanged)
        for teacher, pupil in OTHER_VIEW.items():
            log_odds = models[teacher].log_odds(batch[teacher])
            nominees = {
                "pupil": pa.repeat(pupil, batch.num_rows),
                "label": (log_odds > 0).astype(np.int32),
                "margin": np.abs(log_odds),
                "text_hash": batch["text_hash"],
                "features": batch[pupil],
            }
            is_sure = sigmoid(np.abs(log_odds)) >= confidence
            yield pa.record_batch(nominees).filter(is_fresh & is_sure)

    def shortlist(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held = _select_most_confident(
                pa.Table.from_batches([*held, batch]), quotas
            ).to_batches()
        yield from held

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shortlist(chain.from_iterable(map(nominate, batches)))

    unlabelled = views.filter("label IS NULL").select(
        "document.text_hash", CONTENT_VIEW, METADATA_VIEW
    )
    lists = unlabelled.mapInArrow(score, _PSEUDO_LABEL_SCHEMA)
    n_lists = views.rdd.getNumPartitions()
    # Shortlists are merged in a tree, so no process receives more than a few of them.
    while n_lists > FAN_IN:
        n_lists = math.ceil(n_lists / FAN_IN)
        lists = lists.repartition(n_lists).mapInArrow(shortlist, _PSEUDO_LABEL_SCHEMA)
    return _select_most_confident(lists.toArrow(), quotas)


def _select_most_confident(nominees: pa.Table, quotas: list[int]) -> pa.Table:
    """For each view and label, its quota of distinct texts with the widest margins."""
    ranked = nominees.sort_by([("margin", "descending"), ("text_hash", "ascending")])
    lists = []
    for pupil, (label, quota) in product(OTHER_VIEW, enumerate(quotas)):
        own = ranked.filter((pc.field("pupil") == pupil) & (pc.field("label") == label))
        _, firsts = np.unique(to_numpy(own["text_hash"]), return_index=True)
        lists.append(own.take(np.sort(firsts)[:quota]))
    return pa.concat_tables(lists)
