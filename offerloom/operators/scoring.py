"""Scoring every product for every SME, and keeping the best, without a row per pair."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.functions.arrays import (
    Batch,
    SparseRows,
    chunks,
    quantise_scores,
    to_list_array,
    to_numpy,
)
from offerloom.operators.joins import collect_if_small
from offerloom.operators.ranking import top_products_in_page, top_products
from offerloom.operators.tiles import TileInput, apply_to_tiles
from offerloom.runtime import materialise

PAGE_PRODUCTS = 1_024
CHUNK_CELLS = 200_000

# A tile that returns whole pages holds all their entries at once, so it takes fewer SMEs.
SMES_PER_SCORING_TILE = 1_024

# Takes some SMEs and a page of products; returns their score matrix, NaN where there is no score.
Scorer = Callable[[Batch, pa.Table], np.ndarray]

# Takes the same; returns a matrix for each part of a score. The ``final_score`` decides the order,
# and is NaN for a product that the SME is not to be offered.
BreakdownScorer = Callable[[Batch, pa.Table], Mapping[str, np.ndarray]]


def rank_products(
    smes: DataFrame,
    products: DataFrame,
    scorer: Scorer,
    n: int | None,
    by: str | None = None,
) -> DataFrame:
    """Each SME's ``n`` best products as ``sme_id, rank, product_id, score``; all if ``n`` is None.

    SMEs that come with their baskets are not offered what they hold.

    Products that fit one page are broadcast and the SMEs stay where they are. Otherwise SMEs meet
    the pages in tiles and the pages' winners are merged. With ``by``, an SME meets only the
    product rows that are equal in that column, which is returned too.
    """
    keys = [by, "sme_id"] if by else ["sme_id"]
    schema = (
        f"{smes.select(keys).schema.toDDL()}, rank int, product_id bigint, score double"
    )

    def rank_page(batch: Batch, page: pa.Table) -> pa.Table:
        ranked = []
        for part in chunks(batch, CHUNK_CELLS // page.num_rows):
            scores = scorer(part, page)
            if "products" in part.schema.names:
                scores[SparseRows.of(part).dense(to_numpy(page["product_id"])) > 0] = (
                    np.nan
                )
            ranked.append(_select_top_n(part.select(keys), page, scores, n))
        return pa.concat_tables(ranked)

    winners, is_one_page = _apply_to_pages(smes, products, rank_page, schema, by)
    return winners if is_one_page else top_products(winners, n, keys)


def rank_products_per_scorer(
    smes: DataFrame, products: DataFrame, scorers: Mapping[str, Scorer]
) -> DataFrame:
    """Every SME and product, with a ``<name>_score`` and a ``<name>_rank`` from each scorer.

    If one page holds all products, they are ranked as they are scored and no rows are sorted.
    """

    def rank_page(batch: Batch, page: pa.Table) -> pa.Table:
        rows, columns = np.divmod(
            np.arange(batch.num_rows * page.num_rows), page.num_rows
        )
        ranked = {"sme_id": batch["sme_id"].take(rows)}
        ranked["product_id"] = page["product_id"].take(columns)
        for name, scorer in scorers.items():
            scores = scorer(batch, page)
            order = np.argsort(-quantise_scores(scores), axis=1, kind="stable")
            ranked[f"{name}_score"] = scores.ravel()
            ranked[f"{name}_rank"] = (
                (np.argsort(order, axis=1) + 1).astype(np.int32).ravel()
            )
        return pa.table(ranked)

    ids = [
        smes.select("sme_id").schema.toDDL(),
        products.select("product_id").schema.toDDL(),
    ]
    schema = ", ".join(
        [*ids, *[f"{name}_score double, {name}_rank int" for name in scorers]]
    )
    ranked, is_whole = _apply_to_pages(
        smes, products, rank_page, schema, tile_smes=SMES_PER_SCORING_TILE
    )
    for name in () if is_whole else scorers:
        ranked = top_products(ranked, None, score=f"{name}_score", rank=f"{name}_rank")
    return ranked


def score_pages(
    smes: DataFrame,
    products: DataFrame,
    assess: BreakdownScorer,
    parts: Sequence[str],
    n: int,
    carried: Sequence[str] = ("sme_id",),
    described: Sequence[str] = ("product_id",),
) -> DataFrame:
    """A row per SME and ``page`` of products, with the SME's ``carried`` columns.

    All products are assessed. A page lists the SME's ``n`` best with their ``described`` columns
    and the ``parts`` of their scores, which may be null. Its metadata tell whether it ``is_whole``:
    chosen from all products.
    """
    traits = products.select(*described).schema.toDDL()
    entry = ", ".join([traits, *[f"{name} double" for name in parts]])
    trait_types = to_arrow_schema(StructType.fromDDL(traits))

    def score_page(batch: Batch, page: pa.Table) -> pa.Table:
        known = page.select(described).cast(trait_types)
        scored = []
        for some in chunks(batch, CHUNK_CELLS // page.num_rows):
            matrices = assess(some, page)
            rows, columns = np.nonzero(_top_n_mask(matrices["final_score"], n))
            if not len(rows):
                continue
            entries = known.take(columns)
            for name in parts:
                scores = matrices[name][rows, columns]
                entries = entries.append_column(
                    name, pa.array(scores, mask=np.isnan(scores))
                )
            sizes = np.bincount(rows, minlength=some.num_rows)
            pages = to_list_array(sizes, entries.to_struct_array().combine_chunks())
            scored.append(
                pa.table({name: some[name] for name in carried} | {"page": pages})
            )
        return pa.concat_tables(scored) if scored else nothing

    schema = f"{smes.select(*carried).schema.toDDL()}, page array<struct<{entry}>>"
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    pages, is_whole = _apply_to_pages(
        smes, products, score_page, schema, tile_smes=SMES_PER_SCORING_TILE
    )
    return pages.withMetadata("page", {"is_whole": is_whole})


def merge_page_rankings(
    pages: DataFrame, n: int, details: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Each SME's ``n`` best entries of its pages, as rows with a ``rank`` and their ``details``.

    The order is that of ``final_score``: the entry's own, or else the one among its details. A
    page that is known to be whole is ranked inside its row, and nothing is shuffled.
    """
    page = pages.schema["page"]

    def final_score(entry: Column) -> Column:
        is_scored = "final_score" in page.dataType.elementType.names
        return (entry if is_scored else details(entry))["final_score"]

    winners = posexplode(top_products_in_page(col("page"), final_score, n)).alias(
        "place", "entry"
    )
    named = [part.alias(name) for name, part in details(col("entry")).items()]
    rank = (col("place") + 1).alias("rank")
    ranked = pages.select("*", winners).select(
        "sme_id", rank, "entry.product_id", *named
    )
    return (
        ranked
        if page.metadata.get("is_whole")
        else top_products(ranked, n, score="final_score")
    )


def build_held_mask(smes: Batch, page: pa.Table) -> np.ndarray:
    """Whether each SME has each product of the page among its ``products``."""
    held = SparseRows.of(smes, "products")
    return _densify_for_page(held.with_values(np.ones(len(held.values))), page) > 0


def rating_maps_to_matrix(
    maps: pa.Array | pa.ChunkedArray, page: pa.Table
) -> np.ndarray:
    """Maps from product to rating as a matrix over the page, NaN where there is no rating."""
    entry = pa.struct([("key", pa.int64()), ("value", pa.float64())])
    lists = maps.cast(pa.list_(entry))
    sizes = pc.list_value_length(lists).fill_null(0)
    entries = pc.list_flatten(lists)
    return rating_rows_to_matrix(
        SparseRows(*map(to_numpy, [sizes, *entries.flatten()])), page
    )


def rating_rows_to_matrix(ratings: SparseRows, page: pa.Table) -> np.ndarray:
    """Rows of ratings as a matrix over the page, NaN where there is no rating."""
    matrix = _densify_for_page(ratings, page)
    return np.where(matrix > 0, matrix, np.nan)


def _top_n_mask(scores: np.ndarray, n: int) -> np.ndarray:
    """Which cells are among the ``n`` best of their row: no NaN, and of equal ones the first."""
    is_open = ~np.isnan(scores)
    place = -min(n, scores.shape[1])
    keys = np.where(is_open, quantise_scores(scores), -np.inf)
    last = np.partition(keys, place)[:, place, None]
    is_better = keys > last
    is_tied = is_open & (keys == last)
    n_free = n - is_better.sum(axis=1, keepdims=True)
    return is_better | is_tied & (is_tied.cumsum(axis=1) <= n_free)


def _densify_for_page(rows: SparseRows, page: pa.Table) -> np.ndarray:
    product_ids, slots = np.unique(to_numpy(page["product_id"]), return_inverse=True)
    return rows.dense(product_ids)[:, slots]


def _apply_to_pages(
    smes: DataFrame,
    products: DataFrame,
    work: Callable[[Batch, pa.Table], pa.Table],
    schema: str,
    by: str | None = None,
    tile_smes: int | None = None,
) -> tuple[DataFrame, bool]:
    """The results of ``work`` on all SMEs with every page, and whether one page held all."""
    only_page = None if by else collect_if_small(products, PAGE_PRODUCTS)
    if only_page is not None and only_page.num_rows:
        shared = smes.sparkSession.sparkContext.broadcast(
            only_page.sort_by("product_id")
        )

        def work_on_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, CHUNK_CELLS // shared.value.num_rows):
                    yield from work(part, shared.value).to_batches()

        return smes.mapInArrow(work_on_batches, schema), True

    bucket = col(by) if by else lit(0)
    pages = TileInput(
        materialise(products.withColumn("bucket", bucket)), "product_id", PAGE_PRODUCTS
    )
    asking = TileInput(smes.withColumn("bucket", bucket), "sme_id", tile_smes)
    return apply_to_tiles(asking, pages, work, schema), False


def _select_top_n(
    keys: Batch, page: pa.Table, scores: np.ndarray, n: int | None
) -> pa.Table:
    """The page is sorted by id and NaN sorts last, so a stable sort settles ties and gaps."""
    columns = np.argsort(-quantise_scores(scores), axis=1, kind="stable")[:, :n]
    best = np.take_along_axis(scores, columns, axis=1)
    rows, places = np.nonzero(~np.isnan(best))
    return pa.table(
        {
            **{name: keys[name].take(rows) for name in keys.schema.names},
            "rank": (places + 1).astype(np.int32),
            "product_id": to_numpy(page["product_id"])[columns[rows, places]],
            "score": best[rows, places],
        }
    )
