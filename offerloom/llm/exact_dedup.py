"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes ``s`` is ``H(s) = sum(s[i] * BASE**i)`` modulo a prime. Because
``H(a + b) = H(a) + BASE**len(a) * H(b)``, each chunk can be hashed independently and shifted by its
offset, and the text's fingerprint is a plain sum. Texts with equal fingerprints are only
candidates: they are confirmed as duplicates once all their chunks have been compared.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    first,
    length,
    posexplode_outer,
    struct,
)

from offerloom.functions.arrays import to_list_array, to_numpy, ragged_indices
from offerloom.llm.batches import from_binary, to_binary
from offerloom.llm.documents import document_key, select_kept_documents, text_or_empty
from offerloom.llm.staging import broadcast_if_small, materialise_compacted
from offerloom.operators.joins import salted_join
from offerloom.runtime import materialise, repartition_for_compute

PRIME = 2**61 - 1
BASE = 0x1B873593CC9E2D51
CHUNK_BYTES = 2**16

# Powers are split into high and low halves at this bit, so a chunk's dot products fit in 64 bits.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 2**24


def normalise_bytes(data: bytes) -> bytes:
    """Lower-case A-Z in UTF-8 bytes; each chunk of a text can be normalised independently."""
    return data.lower()


class ChunkHasher:
    """Computes a chunk's contribution to the fingerprint of its text."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME):
        powers = [1]
        while len(powers) < chunk_bytes:
            powers.append(powers[-1] * BASE % modulus)
        self._halves = np.stack(np.divmod(np.array(powers, np.int64), 2**_HALF_BITS))
        self._modulus = modulus

    def term(self, chunk: bytes, offset: int = 0) -> int:
        """Return the hash of ``chunk``, shifted by the ``offset`` bytes that precede it."""
        high, low = (
            self._halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return (
            ((high << _HALF_BITS) + low)
            * pow(BASE, offset, self._modulus)
            % self._modulus
        )


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, keeping the largest id.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size`` (rows, including repeats),
    ``kept``, ``repeats`` and ``document``. Null and empty texts are equal, a null id is kept only
    if its group has no other id, and empty input returns no rows. Neither ``chunk_bytes`` nor
    ``modulus`` affects the result: hash collisions are regrouped in a further pass.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= PRIME):
        raise ValueError(
            f"Chunks hold 1 to {_MAX_CHUNK_BYTES} bytes; the modulus is 2 to {PRIME}"
        )
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("data")
    )
    pending = materialise_compacted(
        _compute_fingerprints(texts, chunk_bytes, modulus), like=documents
    )
    verified = []
    while True:
        assignments = materialise_compacted(
            _with_representatives(pending), like=pending
        )
        collisions = materialise_compacted(
            _find_hash_collisions(texts, assignments, chunk_bytes), like=assignments
        )
        if collisions.isEmpty():
            return _build_dedup_results(
                reduce(DataFrame.unionByName, verified, assignments)
            )
        verified.append(assignments.join(collisions, "document", "left_anti"))
        pending = assignments.join(collisions, "document", "left_semi").drop("leader")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per group found by ``find_exact_duplicates``, preserving all columns."""
    return select_kept_documents(documents, find_exact_duplicates(documents))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into rows of ``offset`` and ``chunk``; an empty text has one empty chunk."""

    # Spark's substring would copy the whole text once for every chunk.
    @arrow_udf("array<binary>")
    def split_bytes(values: pa.Array) -> pa.Array:
        sizes, data = from_binary(values, np.uint8)
        n_chunks = np.maximum(1, -(-sizes // chunk_bytes))
        text_indices, chunk_indices = ragged_indices(n_chunks)
        lengths = np.minimum(
            chunk_bytes, sizes[text_indices] - chunk_indices * chunk_bytes
        )
        return to_list_array(n_chunks, to_binary(lengths, data))

    chunks = texts.select(
        "*", posexplode_outer(split_bytes("data")).alias("place", "chunk")
    )
    return chunks.withColumn("offset", col("place") * chunk_bytes).drop("data", "place")


def _compute_fingerprints(
    texts: DataFrame, chunk_bytes: int, modulus: int
) -> DataFrame:
    """Return each ``document`` with its ``repeats`` and ``fingerprint`` (hash and byte length)."""

    @arrow_udf("long")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = ChunkHasher(chunk_bytes, modulus)
        for chunks, offsets in batches:
            normalised = (normalise_bytes(chunk.as_py()) for chunk in chunks)
            yield pa.array(
                map(hasher.term, normalised, offsets.to_pylist()), pa.int64()
            )

    # Hash short texts without a shuffle; repartition the chunks of longer ones across all tasks.
    is_short = length("data") <= chunk_bytes
    long_chunks = repartition_for_compute(
        _split_into_chunks(texts.filter(~is_short), chunk_bytes), "document", "offset"
    )
    short_chunks = texts.filter(is_short).selectExpr(
        "document", "data AS chunk", "0 AS offset"
    )
    chunk_hashes = short_chunks.unionByName(long_chunks).withColumn(
        "term", hash_chunks("chunk", "offset")
    )
    sums = chunk_hashes.groupBy("document").agg(
        count_if(col("offset") == 0).alias("repeats"),
        F.sum(col("term").cast("decimal(19, 0)")).alias("total"),
        F.sum(length("chunk")).alias("n_bytes"),
    )
    hash_value = (col("total") / col("repeats") % modulus).cast("long")
    fingerprint = struct(
        hash_value.alias("value"), expr("n_bytes div repeats").alias("n_bytes")
    )
    return sums.select("document", "repeats", fingerprint.alias("fingerprint"))


def _with_representatives(fingerprints: DataFrame) -> DataFrame:
    """Add ``leader``: the largest document key with the same fingerprint, or null if unique."""
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.max("document").alias("leader"), count("*").alias("n")
    )
    candidate_groups = representatives.filter("n > 1").drop("n")
    return salted_join(
        fingerprints, candidate_groups, ["fingerprint"], "document", "left"
    )


def _find_hash_collisions(
    texts: DataFrame, assignments: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the candidates with a chunk that differs from their leader's at the same offset."""

    @arrow_udf("boolean")
    def chunks_differ(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(to_numpy(left), to_numpy(right))
        return pa.array(
            [normalise_bytes(a) != normalise_bytes(b) for a, b in pairs], pa.bool_()
        )

    candidates = broadcast_if_small(
        assignments.filter("leader IS NOT NULL").select("document", "leader")
    )
    chunks = materialise(
        _split_into_chunks(texts.join(candidates, "document"), chunk_bytes)
    )
    is_leader = col("document") == col("leader")
    leader_chunks = chunks.filter(is_leader).groupBy("leader", "offset")
    leader_chunks = leader_chunks.agg(first("chunk").alias("model"))
    pairs = salted_join(
        chunks.filter(~is_leader), leader_chunks, ["leader", "offset"], "document"
    )
    # Most duplicates are byte-identical before normalisation, so they can skip the Python UDF.
    return (
        pairs.filter("chunk != model")
        .filter(chunks_differ("chunk", "model"))
        .select("document")
    )


def _build_dedup_results(assignments: DataFrame) -> DataFrame:
    grouped = assignments.filter("leader IS NOT NULL")
    group_sizes = grouped.groupBy("leader").agg(F.sum("repeats").alias("group_size"))
    singletons = assignments.filter("leader IS NULL").withColumns(
        {"leader": col("document"), "group_size": col("repeats")}
    )
    return singletons.unionByName(
        salted_join(grouped, group_sizes, ["leader"], "document")
    ).select(
        "document.doc_id",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        (col("document") == col("leader")).alias("kept"),
        "repeats",
        "document",
    )
