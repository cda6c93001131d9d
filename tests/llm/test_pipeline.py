from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from offerloom.runtime import create_small_df
from offerloom.sources.store import Store
from offerloom.sources.tables import read_table
from tests.llm.corpus import (
    SCHEMA,
    make_documents_df,
    replace_random_words,
    with_clashing_columns,
)


def test_pipeline_applies_every_stage(spark, small_data, tmp_path):
    documents, labels = [
        read_table(spark, small_data, name) for name in ("documents", "labels")
    ]
    good_doc = (
        documents.join(labels.filter("quality = 1"), "doc_id")
        .orderBy("n_chars")
        .tail(1)[0]
    )
    new_text = "\n".join(
        " ".join(reversed(line.split())) for line in good_doc.text.splitlines()
    )
    injected_rows = [
        (1_000, new_text),
        (1_001, new_text),
        (1_001, new_text),
        (1_002, new_text + " " + replace_random_words(good_doc.text, 0, 1)[:40]),
        (1_003, "spam " * 400),
        (1_004, None),
        (None, ""),
    ]
    injected_df = create_small_df(
        spark, [(*row, None, None, None) for row in injected_rows], SCHEMA
    )
    raw_df = with_clashing_columns(documents.union(injected_df))
    raw_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    tables = [
        Store(spark, tmp_path / "out").read(name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.columns == raw_df.columns for table in tables[:-1])
    filtered, exact_deduped, near_deduped, mixed = [
        Counter(row.doc_id for row in table.collect()) for table in tables[:-1]
    ]
    injected_ids = [None, *range(1_000, 1_005)]
    assert [filtered[doc_id] for doc_id in injected_ids] == [0, 1, 2, 1, 0, 0]
    assert [exact_deduped[doc_id] for doc_id in injected_ids] == [0, 0, 1, 1, 0, 0]
    assert [near_deduped[doc_id] for doc_id in injected_ids] == [0, 0, 1, 0, 0, 0]
    assert mixed.keys() < near_deduped.keys() < exact_deduped.keys() < filtered.keys()
    assert max(mixed.values()) == 3
    assert Counter(row.doc_id for row in pieces.filter("start = 0").collect()) == mixed


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_filter_stage(condition):
        return lambda spark, docs, sf_dir: docs.filter(condition)

    def run_pipeline(first_filter, second_filter, resume):
        stages = [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"), resume)

    documents = make_documents_df(spark, [(1, "a"), (2, "b"), (3, "c")])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    failing_filter = "boolean(raise_error(text))"
    with pytest.raises(PySparkException):
        run_pipeline("doc_id > 1", failing_filter, resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 1", "doc_id < 3", resume=False)
    assert [
        row.doc_id
        for row in run_pipeline(failing_filter, "doc_id < 3", resume=True).collect()
    ] == [2]
