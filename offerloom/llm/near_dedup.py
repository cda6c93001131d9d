"""Near-duplicate detection using banded weighted MinHash (LSH), verified by weighted Jaccard.

Clusters are the connected components of all verified candidate pairs, but those pairs are never
materialised as rows. Texts are assigned to tiles (comparison groups of bounded size), and each tile
compares only texts that are not yet connected.

1. Each text gets a locality key (``site``): the least rare text that shares a bucket with it. A
   large site is split into chunks, and each chunk shares a tile with the first. This resolves most
   clusters with work linear in their size.
2. A bucket that still spans several clusters has outliers (``is_stray``): texts outside its largest
   cluster. Each chunk with an outlier shares a tile with every chunk of that bucket, so no
   candidate pair is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from offerloom.functions.arrays import to_matrix, to_numpy, ragged_indices
from offerloom.functions.hashing import hash_bucket
from offerloom.llm.batches import from_binary, iter_sorted_groups
from offerloom.llm.components import connected_components
from offerloom.llm.documents import document_key, select_kept_documents, text_or_empty
from offerloom.llm.shingles import TOLERANCE, SimilarityConfig, sketch_texts
from offerloom.llm.staging import materialise_compacted
from offerloom.operators.joins import salted_join
from offerloom.runtime import repartition_for_compute

CHUNK_TEXTS = 400
CHUNK_BYTES = 2**22


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by text similarity and mark the smallest id in each cluster as kept.

    Returns one row per document: ``doc_id``, ``class_id`` (the kept id), ``class_size`` (row count,
    including duplicate rows), ``kept``, ``repeats`` and ``document``. Text is split on whitespace
    and lower-cased. A text shorter than a shingle counts as one shingle, so null, empty and blank
    texts form one cluster; long texts are not truncated. Null ids sort first, the similarity
    threshold is inclusive, and empty input returns no rows.
    """
    text = text_or_empty()
    texts = documents.select(
        document_key(), unhex(sha2(text, 256)).alias("digest"), text.alias("text")
    )
    members = texts.groupBy("document", "digest").agg(
        count("*").alias("repeats"), F.max(octet_length("text")).alias("n_bytes")
    )
    members = materialise_compacted(members, like=documents)
    distinct_texts = members.select("digest", "n_bytes").distinct()
    n_texts, n_bytes = distinct_texts.agg(count("*"), F.sum("n_bytes")).first()
    sketches = sketch_texts(texts.drop("document"), n_texts, n_bytes or 0, similarity)
    sketches = materialise_compacted(sketches, like=members)
    return _build_cluster_results(
        members, _cluster_sketches(sketches, similarity.threshold)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_near_duplicates``."""
    return select_kept_documents(documents, find_near_duplicates(documents, similarity))


def _cluster_sketches(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the ``digest`` of each sketched text with the ``root`` of its connected component."""
    chunked_nodes = _assign_chunks(
        materialise_compacted(_assign_locality_keys(sketches), like=sketches)
    )
    pieces = when(col("piece") == 0, sequence(lit(0), col("n_pieces") - 1))
    tile_assignments = chunked_nodes.withColumn(
        "met", explode(coalesce(pieces, array("piece")))
    ).select("node", col("node").alias("root"), xxhash64("site", "met").alias("tile"))
    roots = connected_components(
        _verify_candidate_links(tile_assignments, sketches, threshold)
    )
    unresolved = _find_unresolved_buckets(_with_roots(chunked_nodes, roots), sketches)
    if not unresolved.isEmpty():
        extra_links = _verify_candidate_links(
            _assign_cross_cluster_tiles(unresolved), sketches, threshold
        )
        roots = connected_components(roots.unionByName(extra_links))
    return _with_roots(sketches.select("node", "digest"), roots).drop("node")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _assign_locality_keys(sketches: DataFrame) -> DataFrame:
    """Assign each text that has a candidate a ``site``: the least rare text in its buckets."""
    entries = sketches.select(
        "node",
        "rarity",
        length("shingles").alias("n_bytes"),
        explode("bands").alias("bucket"),
    )
    pivots = entries.groupBy("bucket").agg(
        F.min(struct("rarity", "node")).alias("pivot"), count("*").alias("n")
    )
    candidates = salted_join(entries, pivots.filter("n > 1"), ["bucket"], "node")
    return candidates.groupBy("node", "n_bytes").agg(
        F.min("pivot")["node"].alias("site")
    )


def _assign_chunks(nodes: DataFrame) -> DataFrame:
    """Split each ``site`` into ``n_pieces``; ``chunk`` identifies one (site, piece) pair."""
    required_pieces = greatest(count("*") / CHUNK_TEXTS, F.sum("n_bytes") / CHUNK_BYTES)
    piece_counts = nodes.groupBy("site").agg(
        ceil(required_pieces).cast("int").alias("n_pieces")
    )
    hashed_piece = hash_bucket("node", col("n_pieces"))
    piece = when(col("node") == col("site"), 0).otherwise(hashed_piece)
    split_nodes = salted_join(nodes, piece_counts, ["site"], "node").withColumn(
        "piece", piece
    )
    return materialise_compacted(
        split_nodes.withColumn("chunk", xxhash64("site", "piece")), like=nodes
    )


def _find_unresolved_buckets(
    chunked_nodes: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the entries of buckets that span both multiple clusters and multiple chunks."""
    node_bands = materialise_compacted(
        chunked_nodes.join(sketches.select("node", "bands"), "node"), like=sketches
    )
    entries = node_bands.withColumn("bucket", explode("bands"))
    clusters = entries.groupBy("bucket", "root").agg(
        count("*").alias("n"), F.min("chunk").alias("low"), F.max("chunk").alias("high")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("n", "root"))["root"].alias("largest"),
        ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    is_outlier = (col("root") != col("largest")).alias("is_stray")
    unresolved = salted_join(entries, buckets.filter("is_open"), ["bucket"], "node")
    unresolved = unresolved.select(
        "bucket", "node", "root", "site", "n_bytes", is_outlier
    )
    return materialise_compacted(unresolved, like=entries)


def _assign_cross_cluster_tiles(entries: DataFrame) -> DataFrame:
    """Assign texts to tiles so that each outlier shares a tile with every text in its bucket."""
    # Chunk outliers separately so that a few of them do not pull whole sites into extra tiles.
    nodes = entries.groupBy("node", "root", "n_bytes").agg(
        xxhash64(first("site"), bool_or("is_stray")).alias("site")
    )
    nodes = _assign_chunks(materialise_compacted(nodes, like=entries)).select(
        "node", "root", "chunk"
    )
    chunks = entries.join(nodes, "node").groupBy("bucket", "chunk")
    chunks = materialise_compacted(
        chunks.agg(bool_or("is_stray").alias("has_stray")), like=entries
    )
    outlier_chunks = chunks.filter("has_stray").select(
        "bucket", col("chunk").alias("visitor")
    )
    pair = array_distinct(sort_array(array("chunk", "visitor")))
    pairs = (
        salted_join(chunks, outlier_chunks, ["bucket"], "chunk")
        .select(pair.alias("pair"))
        .distinct()
    )
    tiles = pairs.select(xxhash64("pair").alias("tile"), explode("pair").alias("chunk"))
    return tiles.join(nodes, "chunk").select("node", "root", "tile")


def _verify_candidate_links(
    tile_assignments: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return the verified links between roots in ``tile_assignments`` (tile, node, root)."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(batches, "tile"):
            old_roots, first_indices = np.unique(
                to_numpy(tile["root"]), return_index=True
            )
            new_roots = merge_similar_texts(tile, threshold)[first_indices]
            yield pa.record_batch(
                {
                    "node": old_roots[new_roots < old_roots],
                    "root": new_roots[new_roots < old_roots],
                }
            )

    vectors = sketches.select("node", "total", "shingles", "weights", "bands")
    tiled_vectors = salted_join(
        materialise_compacted(tile_assignments, like=sketches),
        vectors,
        ["node"],
        "tile",
    )
    tiles = repartition_for_compute(tiled_vectors, "tile").sortWithinPartitions("tile")
    return materialise_compacted(
        tiles.mapInArrow(verify_tiles, "node long, root long"), like=sketches
    )


def merge_similar_texts(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return each text's root after merging texts that share a band and meet ``threshold``."""
    roots = to_numpy(tile["root"]).copy()
    totals = to_numpy(tile["total"])
    bands = to_matrix(tile["bands"])
    sizes, weights = from_binary(tile["weights"], np.float32)
    unique_shingles, columns = np.unique(
        from_binary(tile["shingles"], np.uint64)[1], return_inverse=True
    )
    starts = np.cumsum(sizes) - sizes
    max_overlaps = np.bincount(ragged_indices(sizes)[0], weights, len(sizes))
    dense_weights = np.zeros(len(unique_shingles), np.float32)

    def filter_by_jaccard(
        text_index: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        unions = totals[text_index] + totals[candidates] - overlaps
        return candidates[overlaps >= (threshold - TOLERANCE) * unions]

    for text_index in range(len(roots) - 1):
        candidates = text_index + np.flatnonzero(
            roots[text_index:] != roots[text_index]
        )
        candidates = filter_by_jaccard(
            text_index,
            candidates,
            np.minimum(max_overlaps[text_index], max_overlaps[candidates]),
        )
        candidates = candidates[(bands[candidates] == bands[text_index]).any(axis=1)]
        if not len(candidates):
            continue
        text_slice = slice(starts[text_index], starts[text_index] + sizes[text_index])
        dense_weights[columns[text_slice]] = weights[text_slice]
        candidate_indices, offsets = ragged_indices(sizes[candidates])
        entries = starts[candidates][candidate_indices] + offsets
        min_weights = np.minimum(dense_weights[columns[entries]], weights[entries])
        dense_weights[columns[text_slice]] = 0
        matches = filter_by_jaccard(
            text_index,
            candidates,
            np.bincount(candidate_indices, min_weights, len(candidates)),
        )
        merged_roots = np.append(roots[matches], roots[text_index])
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots


def _build_cluster_results(members: DataFrame, digest_roots: DataFrame) -> DataFrame:
    # A text without a sketch is clustered only with its exact duplicates.
    label = struct("root", when(isnull("root"), col("digest")).alias("digest"))
    labelled = salted_join(members, digest_roots, ["digest"], "document", "left")
    labelled = materialise_compacted(
        labelled.select("document", "repeats", label.alias("label")), like=members
    )
    clusters = labelled.groupBy("label").agg(
        F.min("document").alias("first"), F.sum("repeats").alias("class_size")
    )
    return salted_join(labelled, clusters, ["label"], "document").select(
        "document.doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("document") == col("first")).alias("kept"),
        "repeats",
        "document",
    )
