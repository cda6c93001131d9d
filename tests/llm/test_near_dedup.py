import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm.batches import group_by_partition_id
from offerloom.llm.components import connected_components
from offerloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from offerloom.llm.shingles import SimilarityConfig, sketch_texts
from offerloom.llm.weighted_minhash import WeightedSampler
from offerloom.runtime import create_small_df
from offerloom.sources.tables import read_table
from tests.llm.corpus import make_documents_df, replace_random_words, prose
from tests.support import assert_rows_equal

COLUMNS = ["doc_id", "class_id", "class_size", "kept"]


def make_corpus() -> list[tuple]:
    """Build a corpus with a dense cluster, a transitive chain, near-threshold pairs and singletons."""
    texts = [replace_random_words(prose(0, 200), seed, seed % 7) for seed in range(70)]
    texts.append(prose(1, 200))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], seed, 3))
    for seed in range(2, 14):
        texts += [prose(seed, 300), replace_random_words(prose(seed, 300), seed, seed)]
    texts += [f"{prose(20, 70)} {prose(seed, 40)}" for seed in range(30, 60)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def compute_tf_idf(rows) -> dict[str, dict]:
    def count_shingles(text):
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    counts = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freqs = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    prior = 1 + 0.01 * len(counts)
    idf = {
        key: 1 + math.log((len(counts) + prior) / (n + prior))
        for key, n in doc_freqs.items()
    }
    return {
        text: {key: (1 + math.log(n)) * idf[key] for key, n in shingle_counts.items()}
        for text, shingle_counts in counts.items()
    }


def brute_force_dedup(rows) -> list[tuple]:
    weights = compute_tf_idf(rows)
    clusters = {text: {text} for text in weights}
    for (text_a, a), (text_b, b) in combinations(weights.items(), 2):
        overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
        if overlap and overlap >= 0.8 * (sum(a.values()) + sum(b.values()) - overlap):
            merged = clusters[text_a] | clusters[text_b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        expected.append((doc_id, min(ids), len(ids), doc_id == min(ids)))
    return expected


@pytest.mark.parametrize("n_elements", [6, 1_500])
def test_minhash_collision_rate_matches_weighted_jaccard(n_elements):
    rng = np.random.default_rng(n_elements)
    elements = rng.integers(0, 2**48, n_elements, np.uint64)
    a, b = rng.uniform(0.2, 9, (2, n_elements))
    b[: n_elements // 6] = 0
    sampler = WeightedSampler(n_bands=4_000, rows_per_band=1)
    collision_rate = np.mean(
        sampler.samples(elements, a) == sampler.samples(elements[b > 0], b[b > 0])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_weights_use_exact_document_frequencies(spark, any_limits):
    weights = compute_tf_idf(make_corpus())
    texts = make_documents_df(spark, make_corpus()).selectExpr(
        "CAST(text AS binary) AS digest", "text"
    )
    sketches = sketch_texts(texts, len(weights), 0, SimilarityConfig(threshold=0))
    totals = dict(sketches.selectExpr("CAST(digest AS string)", "total").collect())
    assert totals == pytest.approx(
        {text: sum(tf_idf.values()) for text, tf_idf in weights.items()}
    )


def test_deduplicates_within_block_without_extra_shuffle(spark, capsys):
    df = spark.range(0, 600, 1, 20).selectExpr(
        "int(id % 2) AS block", "id % 6 AS digest", "id"
    )
    blocks = group_by_partition_id(df, "block", one_per="digest")
    sizes = blocks.applyInArrow(
        lambda block: pa.table({"n": [block.num_rows]}), "n long"
    )
    sizes.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(sizes, [(3,), (3,)])


def test_clusters_match_brute_force(spark, any_limits):
    rows = make_corpus()
    expected = brute_force_dedup(rows)
    assert {1, 2, 26} < {size for _, _, size, _ in expected}
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows)).select(COLUMNS), expected
    )


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    documents = read_table(spark, small_data, "documents")
    expected = brute_force_dedup(documents.select("doc_id", "text").collect())
    assert_rows_equal(find_near_duplicates(documents).select(COLUMNS), expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "e w x y z"), (4, "w x y z")]
    clusters = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert_rows_equal(
        clusters.select("doc_id", "class_id"), [(1, 1), (2, 1), (3, 3), (4, 3)]
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = prose(5, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "two more words"),
        (7, long_text),
        (None, replace_random_words(long_text, 0, 200)),
        (8, long_text[: len(long_text) // 2] + prose(6, 25_000)),
    ]
    documents = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(deduplicated.select("doc_id"), [(1,), (4,), (6,), (None,), (8,)])


def test_input_without_near_duplicates_is_unchanged(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert (
        drop_near_duplicates(
            make_documents_df(spark, [(1, prose(1, 9)), (2, prose(2, 9))])
        ).count()
        == 2
    )


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (101, 100)
    ] * 2
    roots = connected_components(create_small_df(spark, edges, "node long, root long"))
    assert_rows_equal(roots, [(node, 0) for node in range(1, 60)] + [(101, 100)])
