import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm import packing as packer
from offerloom.llm import queries, retrieval
from offerloom.llm.batches import PartitionLayout
from offerloom.llm.bm25 import CorpusStatistics, InvertedIndex
from offerloom.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    pack_documents,
    build_padded_sequences,
)
from offerloom.llm.tokens import Encoder, Vocabulary
from offerloom.sources.tables import read_table
from tests.llm.corpus import make_documents_df, prose


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_training_vocabulary()


def reference_token_ids(vocabulary: Vocabulary, texts) -> list[list[int]]:
    tokenizer = vocabulary.tokenizer
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def validate_and_group_sequences(pieces, window: int) -> list[list]:
    """Group pieces by sequence, asserting that they are contiguous and fit the context window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= window - piece.offset
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=1
    )
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u0301\0ΣİéJ😀中'.,19",
        "'s",
        "don",
        "t",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)
    ]
    encoder = Encoder(vocabulary)
    for texts in (random_texts, ["", " "], ["\xa0"], ["x" * 5_000]):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            np.frombuffer(ids, "u2").tolist() for ids in encoded
        ] == reference_token_ids(vocabulary, texts)


def test_scores_match_bm25_formula():
    documents = [[0, 1, 1, 2], [1, 2, 2, 2, 3, 3], [3, 4], [0, 1]]
    doc_freqs = np.array([20, 30, 5, 9, 2])
    statistics = CorpusStatistics(doc_freqs, n_documents=100, n_tokens=500)
    index = InvertedIndex(np.array([4, 6, 2, 2]), np.concatenate(documents), statistics)

    def bm25(term, document):
        idf = math.log(1 + (100 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        count = document.count(term)
        return idf * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(document) / 5))

    expected = [
        sum(bm25(term, document) for term in (0, 1, 2)) for document in documents
    ]
    assert index.scores(0) == pytest.approx(expected)
    multi_term_scores, single_term_scores = index.block_scores(
        [np.array([0, 1, 2]), np.array([2])]
    )
    assert multi_term_scores.tolist() == index.scores(0).tolist()
    assert single_term_scores == pytest.approx(
        [bm25(2, document) for document in documents]
    )


def test_hot_key_is_spread_across_partitions():
    layout = PartitionLayout(np.array([30, 0, 900, 70]), part_size=100)
    keys = np.repeat(np.arange(4), layout.sizes)
    assert np.bincount(layout.part_of(keys, np.arange(1_000))).tolist() == [100] * 10
    assert layout.parts_holding(np.array([0, 2]))[0].tolist() == [0, *range(10)]


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(window=64, shard_tokens=3_000)]
)
def test_pieces_reconstruct_every_input_row(spark, vocabulary, packing):
    rows = [(doc_id, prose(doc_id, 3 * doc_id)) for doc_id in range(60)]
    rows += [(60, None), (None, "no id"), (61, prose(61, 20_000))] + [
        (62, "again and again")
    ] * 30
    pieces = pack_documents(
        make_documents_df(spark, rows), vocabulary, packing
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reconstructed[piece.doc_id, piece.row_id, piece.doc_tokens]
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
    expected = zip(rows, reference_token_ids(vocabulary, [text for _, text in rows]))
    assert Counter(
        (doc_id, n, *ids) for (doc_id, _, n), ids in reconstructed.items()
    ) == Counter((doc_id, len(ids), *ids) for (doc_id, _), ids in expected)
    capacity = packing.window * len(
        validate_and_group_sequences(pieces, packing.window)
    )
    assert sum(piece.length for piece in pieces) > 0.97 * capacity


def test_windows_group_by_topic_and_avoid_duplicates(spark, vocabulary):
    topics = [
        "cat dog cow pig",
        "red green blue pink",
        "rain snow wind fog",
        "tea milk wine ale",
    ]
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(topics[n % 4].split(), k=15))) for n in range(160)]
    pieces = pack_documents(
        make_documents_df(spark, rows * 2), vocabulary, PackingConfig(window=64)
    ).collect()
    windows = [
        [piece.doc_id for piece in sequence]
        for sequence in validate_and_group_sequences(pieces, 64)
    ]
    assert np.mean([len({doc_id % 4 for doc_id in ids}) == 1 for ids in windows]) > 0.9
    assert np.mean([len(set(ids)) == len(ids) for ids in windows]) > 0.95


def reference_bm25_scores(documents: list[list[int]]) -> np.ndarray:
    """Return pairwise BM25 scores, using each document's terms as a query (row) against all (columns)."""
    terms = sorted({term for ids in documents for term in ids})
    counts = np.array(
        [
            [term_counts[term] for term in terms]
            for term_counts in map(Counter, documents)
        ]
    )
    doc_freqs = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(documents) - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (
        doc_freqs > 1
    )
    impacts = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    return ((counts > 0) @ impacts.T).round(9)


def test_seed_retrieves_best_unused_neighbours_across_shards(spark, vocabulary):
    texts = [
        f"{prose(n % 5, 3)} {prose(10 + n % 7, 3)} {prose(20 + n, 2)}"
        for n in range(24)
    ]
    packing = PackingConfig(window=128, shard_tokens=100)
    pieces = pack_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, packing
    )
    scores = reference_bm25_scores(reference_token_ids(vocabulary, texts))
    unused = list(range(len(texts)))
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        if piece.offset == 0:
            seed_id = piece.doc_id
        else:
            assert piece.doc_id == unused[scores[seed_id, unused].argmax()]
        if piece.start == 0:
            unused.remove(piece.doc_id)
    assert not unused


@pytest.mark.parametrize("packing", [PackingConfig(), PackingConfig(shard_tokens=100)])
def test_lowest_weighted_term_of_long_seed_affects_ranking(spark, vocabulary, packing):
    passage = " ".join([prose(0, 60)] * 3)
    rows = [(0, f"{passage} cup"), (1, passage), (2, "map"), (3, "cup")]
    pieces = pack_documents(
        make_documents_df(spark, rows), vocabulary, packing
    ).collect()
    (window,) = validate_and_group_sequences(pieces, packing.window)
    assert [piece.doc_id for piece in window] == [0, 1, 3, 2]


def test_competing_lanes_each_select_best_remaining_document(
    spark, vocabulary, monkeypatch
):
    rows = [(n, f"{prose(n % 2, 4)} {prose(2 + n % 9, 3)}") for n in range(22)]
    rows += [(22, "again and again")] * 8
    scores = reference_bm25_scores(
        reference_token_ids(vocabulary, [text for _, text in rows])
    )
    unused = [doc_id for doc_id, _ in rows]
    doc_ids = {}
    lanes = set()
    original_place = packer._Lane.place

    def checked_place(lane, doc_id, number, *args):
        def score_candidate(candidate_id):
            return (
                -1
                if candidate_id in lane.twins
                else scores[doc_ids[lane.seed], candidate_id]
            )

        assert doc_id == (
            unused[0] if lane.seed is None else max(unused, key=score_candidate)
        )
        unused.remove(doc_id)
        lanes.add(lane.number)
        doc_ids[number] = doc_id
        return original_place(lane, doc_id, number, *args)

    monkeypatch.setattr(packer._Lane, "place", checked_place)
    monkeypatch.setattr(packer, "LANE_WINDOWS", 2)
    monkeypatch.setattr(packer, "MIN_DEPTH", 2)
    monkeypatch.setattr(packer, "HITS_AT_ONCE", 16)
    monkeypatch.setattr(retrieval, "FAN_IN", 2)
    packing = PackingConfig(window=64, shard_tokens=100)
    pieces = pack_documents(
        make_documents_df(spark, rows), vocabulary, packing
    ).collect()
    assert len(lanes) > 2 and not unused
    assert len(validate_and_group_sequences(pieces, 64)) == math.ceil(
        sum(piece.length for piece in pieces) / 64
    )


@pytest.mark.parametrize(("n_words", "last_size"), [(17, 2), (18, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, n_words, last_size
):
    text = "cat " * n_words
    pieces = pack_documents(
        make_documents_df(spark, [(1, text)]), vocabulary, PackingConfig(window=16)
    )
    rows = build_padded_sequences(pieces, 16, pad_id=7).orderBy("sequence_id").collect()
    ids = np.frombuffer(b"".join(row.ids for row in rows), TOKEN_ID_DTYPE).tolist()
    assert (
        ids == (reference_token_ids(vocabulary, [text])[0] + [7] * 16)[: 16 + last_size]
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_job_outputs_piece_checksums(spark, small_data, vocabulary):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    ids = dict(zip(texts, reference_token_ids(vocabulary, texts.values())))
    pieces = queries.packed_pieces(spark, small_data).collect()
    for piece in pieces:
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert len(validate_and_group_sequences(pieces, 2_048)) == math.ceil(
        sum(map(len, ids.values())) / 2_048
    )
