import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from offerloom.llm import retrieval
from offerloom.llm.bm25 import CorpusStatistics, InvertedIndex, Postings, count_terms
from offerloom.llm.index_shards import Shard, part_of
from offerloom.llm.retrieval import EXCLUDED_SCORE, CorpusSearch, Query, search_shards
from offerloom.runtime import create_small_df

ID_DTYPE = np.dtype("u2")


@pytest.fixture(scope="module")
def documents() -> list[np.ndarray]:
    """Return long and short documents from three overlapping vocabularies, plus duplicates."""
    rng = np.random.default_rng(0)
    token_ids = [
        rng.integers(0, 400, 3 if n % 2 else 200) + 300 * (n % 3) for n in range(1_200)
    ]
    return [ids.astype(ID_DTYPE) for ids in token_ids + [token_ids[0]] * 300]


@pytest.fixture(scope="module")
def search(spark, documents) -> CorpusSearch:
    doc_frequencies = np.bincount(np.concatenate([np.unique(ids) for ids in documents]))
    statistics = CorpusStatistics(
        doc_frequencies, len(documents), sum(map(len, documents))
    )
    rows = [(n, -(n // 2), ids.tobytes()) for n, ids in enumerate(documents)]
    rows = create_small_df(spark, rows, "number long, twin long, ids binary")
    return CorpusSearch.over(rows, ID_DTYPE, statistics, shard_tokens=4_000)


@pytest.mark.parametrize("in_one_part", [False, True])
def test_index_only_search_matches_brute_force(
    search, documents, in_one_part, monkeypatch
):
    monkeypatch.setattr(retrieval, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(retrieval, "FAN_IN", 2)
    doc_ids = np.arange(len(documents))
    sizes = np.array([len(ids) for ids in documents])
    group_ids = -(doc_ids // 2)
    is_used = part_of(doc_ids, search.n_parts) > 0 if in_one_part else doc_ids % 7 == 0
    queries = [Query(seed, [-4, -650]) for seed in [None, *range(14)]]
    full_index = InvertedIndex(sizes, np.concatenate(documents), search.statistics)
    results = replace(search, rows=None).best_unused(queries, is_used, depth=128)
    for query, hits in zip(queries, results, strict=True):
        scores = (
            np.zeros(len(sizes))
            if query.seed is None
            else full_index.scores(query.seed)
        )
        scores[np.isin(group_ids, query.shunned)] = EXCLUDED_SCORE
        top_ids = [
            n for n in np.lexsort((doc_ids, group_ids, -scores)) if not is_used[n]
        ][:128]
        assert hits["number"].tolist() == top_ids
        assert hits["score"].tolist() == scores[top_ids].tolist()
        assert hits["size"].tolist() == sizes[top_ids].tolist()


def search_all_shards(
    search: CorpusSearch, shards: list[Shard], blocks: list, depth: int
) -> list:
    query_blocks = [
        [(np.unique(ids).tobytes(), []) for ids in block] for block in blocks
    ]
    is_used = np.zeros(search.statistics.n_documents, bool)
    return list(
        search_shards(
            iter(shards), query_blocks, is_used, ID_DTYPE, search.statistics, depth
        )
    )


def test_prunes_documents_that_cannot_reach_top_k(search, documents, monkeypatch):
    shards = list(Shard.all_of(search.index.toArrow().to_batches()))
    scored_counts = []
    original_scores = Postings.scores

    def spy_scores(postings, *args):
        scored_counts.append(postings.n_holders)
        return original_scores(postings, *args)

    monkeypatch.setattr(Postings, "scores", spy_scores)
    (hits,) = search_all_shards(search, shards, [[documents[2]]], depth=5)
    assert len(hits) == 5
    assert sum(scored_counts) < 0.75 * len(documents)


def test_peak_memory_is_bounded_for_thousands_of_queries(search, documents):
    shards = list(Shard.all_of(search.index.toArrow().to_batches()))
    tracemalloc.start()
    results = search_all_shards(search, shards, [documents[:512]] * 8, depth=128)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(map(len, results)) == 4_096 * 128
    assert peak_bytes < 4 * sum(hits.nbytes for hits in results)


@pytest.mark.parametrize("largest", [9, 2**31])
def test_count_terms_handles_small_and_large_term_ids(largest):
    ids = np.array([largest, 0, largest, 0, largest], np.uint32)
    term_counts = [column.tolist() for column in count_terms(np.array([3, 1, 1]), ids)]
    assert term_counts == [[0, 0, 1, 2], [0, largest, 0, largest], [1, 2, 1, 1]]


def test_serialised_hits_are_compact_and_round_trip(search, documents):
    shards = list(Shard.all_of(search.index.toArrow().to_batches()))
    (hits,) = search_all_shards(search, shards, [documents[:512]], depth=128)
    for subset in (hits, hits[:0]):
        (row,) = retrieval._serialise_hits(0, subset).to_pylist()
        assert len(row["hits"]) < hits.nbytes / 3
        assert (
            np.sort(retrieval._unpacked(row["n_hits"], row["hits"])) == np.sort(subset)
        ).all()
