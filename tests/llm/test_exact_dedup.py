from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from offerloom.llm import queries
from offerloom.llm.exact_dedup import (
    BASE,
    PRIME,
    ChunkHasher,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_rows_equal, query

LONG_TEXT = prose(1, 40_000)
ROWS = [
    (1, "Hello World"),
    (2, "hello world"),
    (2, "hello world"),
    (3, "hello  world"),
    (4, "École"),
    (5, "école"),
    (6, None),
    (7, ""),
    (8, "\0"),
    (9, "\0\0"),
    (None, "HELLO WORLD"),
    (None, "no id"),
    (10, LONG_TEXT),
    (11, LONG_TEXT.replace("t", "T")),
    (12, LONG_TEXT[:-1] + "#"),
    (13, "two texts"),
    (13, "under one id"),
    *[(doc_id, "a popular text") for doc_id in range(100, 130)],
]
COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from [
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in set(ids)
        ]


@given(st.binary(max_size=200), st.integers(1, 64))
def test_shifted_chunk_hashes_sum_to_polynomial_hash(data, chunk_bytes):
    hasher = ChunkHasher(chunk_bytes)
    offsets = range(0, len(data), chunk_bytes)
    terms = [
        hasher.term(data[offset : offset + chunk_bytes], offset) for offset in offsets
    ]
    assert (
        sum(terms) % PRIME == sum(byte * BASE**i for i, byte in enumerate(data)) % PRIME
    )


def test_duplicate_groups_match_brute_force(spark, any_limits):
    result = find_exact_duplicates(make_documents_df(spark, ROWS))
    assert_rows_equal(result.select(COLUMNS), list(brute_force_dedup(ROWS)))


def test_hash_collisions_are_resolved_by_chunk_comparison(spark):
    rows = [(doc_id, f"same beginning, é {doc_id % 5}") for doc_id in range(15)]
    result = find_exact_duplicates(
        make_documents_df(spark, rows), chunk_bytes=3, modulus=2
    )
    assert_rows_equal(result.select(COLUMNS), list(brute_force_dedup(rows)))


def test_keeps_one_row_per_group_with_all_columns(spark, any_limits):
    documents = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        doc_id for doc_id, _, _, is_kept in brute_force_dedup(ROWS) if is_kept
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_data):
    columns, expected = query(queries.EXACT_DUPLICATES_SQL, medium_data)
    result = queries.exact_copies(spark, medium_data)
    assert result.columns == columns
    assert_rows_equal(result, expected)
