"""Cogroup two tables by bucket, in tiles small enough for one task."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.functions.hashing import explode_buckets, hash_bucket
from offerloom.operators.joins import make_lookup_joiner
from offerloom.runtime import repartition_for_compute

TILE_ROWS = 16_384


class TileInput(NamedTuple):
    """A DataFrame with a ``bucket`` column, its id column, and the target number of rows per tile."""

    rows: DataFrame
    id_column: str
    tile_rows: int | None = None


def apply_to_tiles(
    left: TileInput,
    right: TileInput,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tiles that cover each left-right row pair within a bucket exactly once.

    A bucket too large for one tile is sharded on both sides, and each pair of shards forms a
    tile, so a skewed bucket is spread across the cluster without dropping rows. Buckets with an
    empty side are not shuffled. Both sides are read twice, first to count their rows, and are
    passed to ``func`` sorted by id.
    """
    sides = {"left": left, "right": right}
    tagged_dfs = [
        side.rows.select("bucket", lit(name).alias("side"))
        for name, side in sides.items()
    ]
    n_shards = [
        ceil(count_if(col("side") == name) / (side.tile_rows or TILE_ROWS)).alias(
            f"n_{name}"
        )
        for name, side in sides.items()
    ]
    shard_counts_df = (
        tagged_dfs[0].unionByName(tagged_dfs[1]).groupBy("bucket").agg(*n_shards)
    )
    with_shard_counts = make_lookup_joiner(
        shard_counts_df.where("n_left > 0 AND n_right > 0"), ["bucket"]
    )

    def group_by_tile(side_name: str, other_name: str) -> GroupedData:
        side = sides[side_name]
        tile_keys = ["bucket", "left_shard", "right_shard"]
        sharded_df = (
            with_shard_counts(side.rows, side.id_column)
            .withColumn(
                f"{side_name}_shard", hash_bucket(side.id_column, col(f"n_{side_name}"))
            )
            .withColumn(f"{other_name}_shard", explode_buckets(col(f"n_{other_name}")))
            .drop("n_left", "n_right")
        )
        # toDF assigns new expression ids, avoiding ambiguous columns if both sides come from one table.
        return repartition_for_compute(
            sharded_df.toDF(*sharded_df.columns), *tile_keys
        ).groupBy(*tile_keys)

    left_id = left.id_column
    right_id = right.id_column
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compute_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if left_rows.num_rows == 0 or right_rows.num_rows == 0:
            return empty_table
        return func(left_rows.sort_by(left_id), right_rows.sort_by(right_id))

    return (
        group_by_tile("left", "right")
        .cogroup(group_by_tile("right", "left"))
        .applyInArrow(compute_tile, schema)
    )
