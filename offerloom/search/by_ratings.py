"""Nearest-neighbour search over SME ratings.

Similarity is the cosine of two rating vectors, multiplied by a same-sector bonus and capped
at 1. Only SMEs that share a product are candidates. The search runs on deduplicated rating
vectors: the distinct combinations of sector and basket.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    inline,
    isnull,
    lit,
    ln,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from offerloom.functions.arrays import (
    Batch,
    SparseRows,
    chunks,
    matrix_to_list_array,
    to_list_array,
    to_numpy,
)
from offerloom.functions.hashing import explode_buckets, fingerprint
from offerloom.operators.ranking import top_n_per_key, with_global_position
from offerloom.operators.tiles import TileInput, apply_to_tiles
from offerloom.runtime import materialise, repartition_for_compute, get_task_count
from offerloom.search.advice import EVIDENCE_SCHEMA, best_advice
from offerloom.search.matching import (
    MATCH_LIST_SCHEMA,
    MATCH_SCHEMA,
    best_matches,
    deduplicate_candidates,
    assign_neighbours,
    assign_neighbour_lists,
    explode_neighbour_lists,
)
from offerloom.search.screening import best_lists, compute_block_bounds, encode_sectors
from offerloom.search.signatures import (
    SectorBonuses,
    SignatureScheme,
    build_index_entries,
    probes,
)

RATING_VECTOR_COLUMNS = ["sector", "products", "ratings"]
BLOCK_ROWS = 1_024
BLOCKS_PER_FLOOR = 4
TILE_TASTES = 65_536
# Each candidate shard emits another match list per query, so these are larger than query shards.
CANDIDATES_PER_QUERY = 4

_ROUTE_SCHEMA = """
    key binary, sector string, products array<bigint>, ratings array<double>,
    members array<string>, asks boolean, floor double, last_id string, filed_in array<bigint>,
    probes array<struct<bucket bigint, examined int, signed array<int>>>"""


def with_rating_vector_key(
    baskets: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Prepare baskets for search: add ``sector`` (null without profiles) and the hash ``key``."""
    if profiles is None:
        with_sector = baskets.withColumn("sector", lit(None).cast("string"))
    else:
        with_sector = baskets.join(
            profiles.select("sme_id", "sector"), "sme_id", "left"
        )
    return materialise(
        with_sector.withColumn("key", fingerprint(*RATING_VECTOR_COLUMNS))
    )


def find_neighbours_by_ratings(
    queries: DataFrame, candidates: DataFrame, k: int, sector_bonus: float = 1.0
) -> DataFrame:
    """Find each query's exact top ``k`` candidates; both come from ``with_rating_vector_key``."""
    return explode_neighbour_lists(
        find_neighbour_lists(queries, candidates, k, sector_bonus)
    )


def find_neighbour_lists(
    queries: DataFrame, candidates: DataFrame, k: int, sector_bonus: float = 1.0
) -> DataFrame:
    """Find each query's exact top ``k`` as arrays of ``neighbour_ids`` and ``similarities``."""
    match_lists = _search(
        queries, candidates, k + 1, sector_bonus, best_lists, MATCH_LIST_SCHEMA
    )
    return assign_neighbour_lists(
        queries.select("sme_id", "key"), match_lists, k, "sme_id"
    )


def find_neighbour_evidence(
    queries: DataFrame, candidates: DataFrame, k: int, sector_bonus: float = 1.0
) -> DataFrame:
    """Find evidence from each rating vector's exact top ``k``, sorted for ``merge_evidence``."""
    evidence = _search(
        queries, candidates, k, sector_bonus, best_advice, EVIDENCE_SCHEMA
    )
    return repartition_for_compute(evidence, "key").sortWithinPartitions("key")


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    sector_bonus: float,
    report: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to every tile that may hold one of a rating vector's top ``k`` matches.

    Each vector is first compared with a block of vectors adjacent in sort order. Its k-th best
    similarity there is a lower bound on its true k-th best, so it only probes the signature buckets
    that could hold a better match. If the bound equals the cap, only lower ids can rank higher.
    """
    vectors = materialise(_deduplicate_rating_vectors(queries, candidates, k))
    scheme = SignatureScheme.fit(vectors)

    @arrow_udf("array<bigint>")
    def compute_sketch(products: pa.Array, ratings: pa.Array) -> pa.Array:
        baskets = SparseRows.of(pa.table({"products": products, "ratings": ratings}))
        return to_list_array(baskets.sizes, scheme.commonest_first(baskets))

    def plan_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_blocks = max(1, batch.num_rows // (BLOCKS_PER_FLOOR * BLOCK_ROWS))
            for block in chunks(batch, math.ceil(batch.num_rows / n_blocks)):
                yield _compute_routes(block, scheme, k, sector_bonus)

    sort_cols = ["sector", "sketch", "key"]
    sketched = vectors.withColumns(
        {
            "sketch": compute_sketch("products", "ratings"),
            "sector_hash": xxhash64("sector"),
        }
    )
    blocks = sketched.repartitionByRange(
        get_task_count(queries.sparkSession), *sort_cols
    )
    routes = materialise(
        blocks.sortWithinPartitions(*sort_cols).mapInArrow(plan_routes, _ROUTE_SCHEMA)
    )

    routed_queries = routes.filter("asks").select(
        "key",
        *RATING_VECTOR_COLUMNS,
        size("members").alias("n_members"),
        "floor",
        "last_id",
        inline("probes"),
    )
    index_entries = routes.filter(size("members") > 0).select(
        "key", *RATING_VECTOR_COLUMNS, "members", explode("filed_in").alias("bucket")
    )
    n_candidates = CANDIDATES_PER_QUERY * TILE_TASTES
    tile_inputs = TileInput(routed_queries, "key", TILE_TASTES), TileInput(
        index_entries, "key", n_candidates
    )
    return apply_to_tiles(
        *tile_inputs, partial(report, k=k, bonus=sector_bonus), schema
    )


def find_approx_neighbours_by_ratings(
    smes: DataFrame, k: int, sector_bonus: float = 1.0
) -> DataFrame:
    """Find each SME's approximate ``k`` nearest neighbours, with exact similarities, in O(n log n).

    Rating vectors are sorted several times by a MinHash sketch and compared within fixed-size
    blocks of each ordering. Two in three orderings group by sector first. The number of orderings
    grows logarithmically with the portfolio size, which keeps recall roughly constant.
    """
    vectors = materialise(deduplicate_candidates(smes, RATING_VECTOR_COLUMNS, k + 1))
    n_blocks = max(1.0, vectors.count() / BLOCK_ROWS)
    n_orderings = 3 * max(2, math.ceil(math.log(n_blocks, 5)))
    order_no = col("order_no")
    replicated = vectors.withColumn(
        "order_no", explode_buckets(n_orderings)
    ).withColumns(
        {
            "scope": when(order_no % 3 > 0, col("sector")),
            "sketch": _minhash_sketch(order_no),
        }
    )
    with_position = with_global_position(
        repartition_for_compute(replicated, "key"),
        ["order_no", "scope", "sketch", "key"],
    )
    blocks = with_position.select(
        *vectors.columns, floor(col("position") / BLOCK_ROWS).alias("block")
    )
    measure = partial(_make_similarity_fn, sector_bonus=sector_bonus)

    def match_block(block: pa.Table) -> pa.Table:
        # Sort the rows so that floating-point similarities are exactly reproducible across runs.
        sorted_block = block.sort_by("key")
        return best_matches(sorted_block, sorted_block, measure, k + 1, above=0.0)

    matches = (
        repartition_for_compute(blocks, "block")
        .groupBy("block")
        .applyInArrow(match_block, MATCH_SCHEMA)
    )
    pairs = repartition_for_compute(matches, "key").groupBy("key", "neighbour_id")
    deduplicated = pairs.agg(F.max("similarity").alias("similarity"))
    return assign_neighbours(smes.select("sme_id", "key"), deduplicated, k, "sme_id")


def _deduplicate_rating_vectors(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the distinct rating vectors of both inputs, each with its ``k`` lowest candidate ids.

    ``asks`` flags the vectors that are queried. Query rows sort last and are truncated along with
    the higher ids, so a vector that fills all ``k`` rows is assumed to be queried.
    """
    rows = candidates.select("key", *RATING_VECTOR_COLUMNS, "sme_id")
    is_queried = lit(True)
    if queries is not candidates:
        rows = rows.unionByName(
            queries.select("key", *RATING_VECTOR_COLUMNS), allowMissingColumns=True
        )
        is_queried = bool_or(isnull("sme_id") | (col("rank") == k))
    return (
        top_n_per_key(rows, ["key"], [asc_nulls_last("sme_id")], k)
        .groupBy("key", *RATING_VECTOR_COLUMNS)
        .agg(
            sort_array(collect_list("sme_id")).alias("members"),
            is_queried.alias("asks"),
        )
    )


def _minhash_sketch(seed: Column) -> Column:
    """Return a basket's product hashes in a random order favouring high ratings (weighted MinHash).

    The more two baskets overlap, the longer the common prefix of their sketches tends to be.
    """

    def weighted_hash(product: Column, rating: Column) -> Column:
        product_hash = F.hash(xxhash64(product, seed))
        uniform = (product_hash.cast("double") + 2**31 + 1) / 2**32
        return struct(
            (-ln(uniform) / (rating * rating)).alias("wait"), product_hash.alias("luck")
        )

    return sort_array(zip_with("products", "ratings", weighted_hash))["luck"]


def _compute_routes(
    block: pa.RecordBatch, scheme: SignatureScheme, k: int, sector_bonus: float
) -> pa.RecordBatch:
    """Compute the bounds, index buckets and probe buckets of each rating vector in a block."""
    lower_bounds, last_ids = compute_block_bounds(block, k, sector_bonus)
    baskets = scheme.rarest_first(SparseRows.of(block))
    signatures = scheme.sign(baskets)
    factors = np.where(
        to_numpy(block["sector"].is_valid()), max(sector_bonus, 1.0), 1.0
    )
    bonuses = SectorBonuses(to_numpy(block["sector_hash"]), factors)
    index_entries = build_index_entries(baskets, signatures, bonuses)
    probe_entries = probes(baskets, signatures, lower_bounds, bonuses)
    examined = probe_entries.examined.astype(np.int32)
    signed = matrix_to_list_array(probe_entries.signed.astype(np.int32))
    probe_batch = pa.record_batch(
        {"bucket": probe_entries.bucket, "examined": examined, "signed": signed}
    )
    return pa.record_batch(
        {
            "key": block["key"],
            "sector": block["sector"],
            "products": to_list_array(baskets.sizes, baskets.products),
            "ratings": to_list_array(baskets.sizes, baskets.values),
            "members": block["members"],
            "asks": block["asks"],
            "floor": lower_bounds,
            "last_id": last_ids,
            "filed_in": to_list_array(
                np.bincount(index_entries.row), index_entries.bucket
            ),
            "probes": to_list_array(
                np.bincount(probe_entries.row), probe_batch.to_struct_array()
            ),
        }
    )


def _make_similarity_fn(
    queries: Batch, candidates: Batch, sector_bonus: float
) -> Callable[[slice], np.ndarray]:
    left = SparseRows.of(queries).unit_length()
    right = SparseRows.of(candidates).unit_length()
    cosines = left.dot_products(right)
    query_sectors, candidate_sectors = encode_sectors(queries, candidates)

    def compute_similarities(row_slice: slice) -> np.ndarray:
        matrix = cosines(row_slice)
        unique_sectors, sector_indices = np.unique(
            query_sectors[row_slice], return_inverse=True
        )
        matrix *= np.where(
            unique_sectors[:, None] == candidate_sectors, sector_bonus, 1.0
        )[sector_indices]
        return np.minimum(matrix, 1.0, out=matrix)

    return compute_similarities
