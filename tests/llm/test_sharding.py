import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length

from offerloom.llm import queries
from offerloom.llm.sharding import assign_shards, assign_to_least_loaded
from tests.llm.corpus import make_documents_df, prose, tiny_portions


def collect_shard_assignments(documents_df, n_shards):
    columns = {"group": col("text"), "size": length("text"), "identity": col("doc_id")}
    return assign_shards(documents_df, n_shards, **columns).collect()


def validate_and_get_shard_loads(rows) -> list[int]:
    """Assert that no group spans shards and slots are contiguous; return the sorted shard loads."""
    loads = Counter()
    slots = defaultdict(list)
    shard_by_text = {}
    for row in rows:
        assert shard_by_text.setdefault(row.text, row.shard) == row.shard
        loads[row.shard] += len(row.text or "")
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sorted(loads.values())


def test_assigns_each_size_to_least_loaded_shard():
    assert assign_to_least_loaded([7, 5, 4, 3, 3], [0, 0]) == [0, 1, 1, 0, 1]
    assert assign_to_least_loaded([1, 1, 1], [0, 5, 0], first=2) == [2, 0, 2]


def test_small_input_matches_sequential_greedy_assignment(spark):
    texts = ["a" * 7, "b" * 5, "cc", "cc", "ddd", "eee", None, None, ""]
    rows = [*enumerate(texts), (None, ""), (None, "")]
    assignments = collect_shard_assignments(make_documents_df(spark, rows), 2)
    assert len(assignments) == len(rows)
    assert validate_and_get_shard_loads(assignments) == [10, 12]


def test_parallel_assignment_balances_shards_despite_skewed_group(spark):
    rng = random.Random(0)
    texts = [prose(seed, int(rng.lognormvariate(3, 1)) + 1) for seed in range(800)]
    documents_df = make_documents_df(spark, enumerate(texts + [prose(0, 40)] * 400))
    with tiny_portions():
        assignments = collect_shard_assignments(documents_df, 6)
        assert sorted(assignments) == sorted(
            collect_shard_assignments(documents_df.repartition(5), 6)
        )
    *other_loads, max_load = validate_and_get_shard_loads(assignments)
    assert max_load == 400 * len(prose(0, 40))
    assert other_loads[-1] - other_loads[0] < 0.01 * other_loads[0]


def test_empty_input_returns_no_rows(spark):
    assert collect_shard_assignments(make_documents_df(spark, []), 3) == []


def test_document_shards_measures_size_in_bytes(spark, tmp_path):
    texts = [None, "", "é😀", prose(0, 50_000)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.document_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        data = (text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert (row.law, row.grown_shard) == ("bytes", None)
    assert rows[0].shard == rows[1].shard
    assert len({row.shard for row in rows}) == 3
