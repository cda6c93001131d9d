import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from offerloom.llm import queries
from offerloom.llm.mixing import (
    cyclic_weights,
    weights_from_table,
    mix_sources,
    plan_mix,
)
from offerloom.runtime import create_small_df
from offerloom.sources.tables import read_table
from tests.llm.corpus import make_documents_df, tiny_portions

WEIGHTS = cyclic_weights([5, 2, 1])


def make_corpus() -> list[tuple]:
    """Build a skewed corpus with sources too small for their weight, a blank source and edge cases."""
    rng = random.Random(0)
    counts = {"Z": 20, "a": 100, "hot": 500, "m": 130, "é": 150, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [("w\t" * int(rng.lognormvariate(4, 1)), source) for source in sources]
    rows += [("x\xa0y z", "hot")] * 200 + [
        ("w " * 30_000, "hot"),
        (None, "a"),
        (" ", "silent"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        scale = (sum(sizes.values()) - sum(capped.values())) / uncapped_weight
        over_cap = {
            s: 3 * size for s, size in sizes.items() if scale * weights[s] > 3 * size
        }
        if over_cap == capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped = over_cap


def assert_balanced(plan, documents, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    assert len(plan) == len(documents)
    for row in plan:
        text, source = documents[row.doc_id]
        assert row.size == len((text or "").encode().split())
        assert 0 <= row.copies <= 3
        sizes[source] += row.size
        sampled_sizes[source] += row.size * row.copies
    targets = compute_expected_targets(sizes)
    for row in plan:
        source = documents[row.doc_id][1]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_tilted_rates_meet_targets_and_copies_approximate_rates(spark, any_limits):
    documents = {doc_id: (text, source) for doc_id, text, source in make_corpus()}
    plan = plan_mix(make_documents_df(spark, make_corpus()), WEIGHTS).collect()
    assert_balanced(plan, documents, tolerance=0.01)
    assert all(abs(row.copies - row.rate) < 1 for row in plan)
    for source in ("Z", "a", "hot", "m", "é", None):
        rows = [row for row in plan if documents[row.doc_id][1] == source]
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, abs=0.5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_independent_of_partitioning(spark):
    documents = make_documents_df(spark, make_corpus())
    first, second = [plan_mix(documents.repartition(n), WEIGHTS) for n in (1, 7)]
    assert dict(first.select("doc_id", "copies").collect()) == dict(
        second.select("doc_id", "copies").collect()
    )


def test_drops_and_replicates_rows_with_all_columns(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c d", None),
        (2, "w " * 12, "unlisted"),
    ]
    documents = make_documents_df(spark, rows)
    weights = weights_from_table(
        create_small_df(spark, [(None, 1.0)], "source string, weight double")
    )
    mixed = mix_sources(documents, weights)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 6, None: 3}


def test_document_in_two_sources_is_sampled_from_weighted_source(spark):
    rows = [
        (doc_id, f"w{doc_id} x", source)
        for doc_id in range(20)
        for source in ("a", "b")
    ]
    weights = weights_from_table(
        create_small_df(spark, [("b", 1.0)], "source string, weight double")
    )
    mixed = mix_sources(make_documents_df(spark, rows), weights)
    assert Counter(row.source for row in mixed.collect()) == {"b": 40}


def test_heavily_replicated_row_is_spread_across_partitions(spark):
    rows = [(1, "x y", "a")] * 40 + [(2, "w " * 160, "b")]
    weights = weights_from_table(
        create_small_df(spark, [("a", 1.0)], "source string, weight double")
    )
    with tiny_portions():
        mixed = mix_sources(make_documents_df(spark, rows), weights)
    partition_sizes = Counter(
        partition for (partition,) in mixed.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 120 and max(partition_sizes.values()) < 80


def test_input_without_words_is_unchanged(spark):
    assert mix_sources(make_documents_df(spark, []), WEIGHTS).isEmpty()
    assert (
        mix_sources(make_documents_df(spark, [(1, None), (2, "")]), WEIGHTS).count()
        == 2
    )


def test_job_balances_sample_corpus(spark, medium_data):
    rows = read_table(spark, medium_data, "documents").collect()
    plan = queries.source_mix(spark, medium_data).collect()
    assert_balanced(
        plan, {row.doc_id: (row.text, row.source) for row in rows}, tolerance=0.03
    )
    assert all(row.taken == row.size * row.copies for row in plan)
