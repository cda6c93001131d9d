"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least-loaded shard. The few largest groups dominate the
balance, so they are scheduled together on the driver. The rest are hashed into buckets, and each
bucket runs the same algorithm, starting from its proportional share of those initial loads. Each
bucket balances its own slice of every shard, so the totals are balanced without any task having
to process all groups.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    xxhash64,
)

from offerloom.functions.hashing import hash_bucket
from offerloom.llm.batches import group_by_partition_id
from offerloom.llm.numbering import add_shuffled_group_index
from offerloom.llm.staging import materialise_compacted
from offerloom.operators.joins import salted_join
from offerloom.runtime import materialise, create_small_df

LARGEST_GROUPS = 4_096
LANE_GROUPS = 20_000

_PLAN_SCHEMA = "group long, shard int"


def assign_to_least_loaded(
    sizes: Sequence[int], loads: Sequence[float], first: int = 0
) -> list[int]:
    """Assign each size to the least-loaded shard, breaking ties in cyclic order from ``first``."""
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    shards = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        shards.append(shard)
    return shards


def assign_shards(
    rows: DataFrame, n_shards: int, *, group: Column, size: Column, identity: Column
) -> DataFrame:
    """Add ``shard``, shared by all rows of a ``group``, and ``slot``, a 0-based index within it.

    Total ``size`` per shard is as balanced as the groups allow. Slots are contiguous and shuffled
    by a hash of ``identity``. Null groups form one group, a null size counts as 0, and size ties
    are broken by a hash of the group, so the result is deterministic. Duplicate rows each get their
    own slot, empty input returns no rows, and existing ``shard`` or ``slot`` columns are replaced.
    All columns go through a shuffle, so pass only those that are needed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = rows.select(
        struct("*").alias("row"),
        # A hash collision is harmless: it only puts both groups in the same shard.
        xxhash64(group).alias("group"),
        coalesce(size, lit(0)).cast("long").alias("size"),
        identity.alias("identity"),
    )
    keyed_df = materialise(keyed_df)
    groups_df = materialise_compacted(
        keyed_df.groupBy("group").agg(F.sum("size").alias("size")), like=keyed_df
    )
    sharded_df = salted_join(
        keyed_df, _plan_group_shards(groups_df, n_shards), ["group"], "identity"
    )
    indexed_df = add_shuffled_group_index(
        materialise_compacted(sharded_df, like=keyed_df), "shard", col("identity")
    )
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        "shard",
        col("place").alias("slot"),
    )


def _plan_group_shards(groups_df: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    largest = groups_df.orderBy(desc("size"), desc("group")).take(LARGEST_GROUPS)
    shards = assign_to_least_loaded([row.size for row in largest], [0] * n_shards)
    plan_df = create_small_df(
        groups_df.sparkSession,
        zip([row.group for row in largest], shards),
        _PLAN_SCHEMA,
    )
    loads = [0] * n_shards
    for row, shard in zip(largest, shards):
        loads[shard] += row.size
    remaining_df = groups_df.join(broadcast(plan_df), "group", "left_anti")
    n_remaining, remaining_size = remaining_df.agg(count("*"), F.sum("size")).first()

    def schedule_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("group", "descending")])
        sizes = bucket["size"].to_pylist()
        fraction = sum(sizes) / (remaining_size or 1)
        first_shard = bucket["lane"][0].as_py()
        assignments = assign_to_least_loaded(
            sizes, [fraction * load for load in loads], first_shard
        )
        return pa.table(
            {"group": bucket["group"], "shard": pa.array(assignments, pa.int32())}
        )

    bucketed_df = remaining_df.withColumn(
        "lane", hash_bucket("group", max(1, math.ceil(n_remaining / LANE_GROUPS)))
    )
    return (
        group_by_partition_id(bucketed_df, "lane")
        .applyInArrow(schedule_bucket, _PLAN_SCHEMA)
        .union(plan_df)
    )
