import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col

from offerloom.functions.arrays import sigmoid
from offerloom.llm.quality import (
    CoTrainingConfig,
    Logistic,
    co_train,
    drop_low_quality,
    build_labelled_views,
    score_quality,
)
from offerloom.llm.quality_views import extract_content_features, decode_features
from offerloom.runtime import create_small_df
from offerloom.sources.tables import read_table
from tests.llm.corpus import WORDS, make_documents_df, prose, with_clashing_columns


def make_junk_text(seed: int, n_words: int) -> str:
    """Generate synthetic low-quality text: one repeated word, or upper-case spam."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    return " ".join([words[0]] * n_words) if seed % 2 else "!! ".join(words).upper()


GOOD_DOCS = [(doc_id, prose(doc_id, 30 + 3 * doc_id)) for doc_id in range(120)]
BAD_DOCS = [
    (doc_id, make_junk_text(doc_id, doc_id - 170)) for doc_id in range(200, 260)
]
LABELS = [(doc_id, 1) for doc_id, _ in GOOD_DOCS[::3]] + [
    (doc_id, 0) for doc_id, _ in BAD_DOCS[::3]
]


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, quality int")
    )


def test_newton_solver_recovers_logistic_coefficients():
    features = np.random.default_rng(0).normal(size=(500, 2))
    model = Logistic.fit(features, sigmoid(features @ [2.0, -1.0] + 0.5), penalty=1e-9)
    assert np.allclose([*model.weights, model.bias], [2.0, -1.0, 0.5], atol=1e-2)


def test_content_features_include_end_of_long_text():
    prefix = prose(0, 30_000)
    clean, with_spam = decode_features(
        extract_content_features(pa.array([prefix, prefix + " spam" * 30_000]))
    )
    assert np.abs(clean - with_spam).max() > 0.5


def test_held_out_documents_are_classified_correctly(spark, medium_data):
    documents, labels = [
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    ]
    scores = score_quality(documents, labels.filter("doc_id % 2 = 0"))
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy("quality")
    by_label = held_out.agg(avg(col("kept").cast("int")), avg("score")).orderBy(
        "quality"
    )
    (_, bad_keep_rate, bad_score), (_, good_keep_rate, good_score) = by_label.collect()
    assert bad_keep_rate <= 0.05 and bad_score < 0.1
    assert good_keep_rate >= 0.99 and good_score > 0.95


def test_views_exchange_pseudo_labels_within_limits(spark):
    views = build_labelled_views(
        make_documents_df(spark, GOOD_DOCS + BAD_DOCS), make_labels_df(spark, LABELS)
    )
    baseline = co_train(views, CoTrainingConfig(max_labelled=40, n_exchanges=0))
    co_trained = co_train(
        views, CoTrainingConfig(max_labelled=40, n_exchanges=2, per_exchange=10)
    )
    assert baseline.n_pseudo_labels == 0
    assert 20 < co_trained.n_pseudo_labels <= 2 * 2 * 11
    for view, classifier in co_trained.views.items():
        assert not np.allclose(classifier.weights, baseline.views[view].weights)


def test_edge_case_rows_are_classified_correctly(spark, any_limits):
    clean_rows = [
        *GOOD_DOCS,
        GOOD_DOCS[1],
        (None, prose(7, 80), None),
        (300, prose(8, 60_000)),
    ]
    documents = make_documents_df(
        spark,
        [*clean_rows, *BAD_DOCS, BAD_DOCS[1], (301, None), (302, ""), (303, " \n")],
    )
    labels = make_labels_df(
        spark, [*LABELS, *LABELS[:5], (200, 1), (1, None), (None, 0), (999, 0)]
    )
    filtered = drop_low_quality(documents, labels)
    assert filtered.columns == documents.columns
    assert sorted(str(row.doc_id) for row in filtered.collect()) == sorted(
        str(row[0]) for row in clean_rows
    )


def test_drops_only_blank_texts_when_a_label_class_is_missing(spark):
    documents = make_documents_df(spark, [*BAD_DOCS[:2], (1, None)])
    for labels in ([], [(200, 0)]):
        scores = score_quality(documents, make_labels_df(spark, labels))
        predictions = sorted(scores.select("doc_id", "score", "kept").collect())
        assert predictions == [(1, 0.0, False), (200, 1.0, True), (201, 1.0, True)]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(
        make_documents_df(spark, []), make_labels_df(spark, LABELS)
    ).isEmpty()
