"""Spark runtime helpers: shared scratch space, checkpointing and parallelism."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, wait
from typing import Any

import pyarrow as pa
from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_SHARD_ROWS = 5_000
MAX_SHARD_ROWS = 1_000_000


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the process ends.
    """
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not scratch_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="offerloom-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_run_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/offerloom-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory, so that it survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow so that no Python task is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def get_task_count(spark: SparkSession) -> int:
    """Return a compute-heavy stage's task count: the shuffle partitions, at least one per core."""
    shuffle_conf_key = "spark.sql.shuffle.partitions"
    partition_counts = [
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        ),
        # Spark's default shuffle partition count is meant for a cluster, not for local mode.
        (
            spark.conf.get(shuffle_conf_key, None)
            if _is_local(spark)
            else spark.conf.get(shuffle_conf_key)
        ),
        spark.sparkContext.defaultParallelism,
    ]
    return max(int(count) for count in partition_counts if count)


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    Adaptive query execution coalesces partitions by size, which would leave it on a few cores.
    """
    return frame.repartition(get_task_count(frame.sparkSession), *keys)


def shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of training shards for ``n_rows``: one per core, within size limits."""
    preferred_count = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_SHARD_ROWS)
    )
    return max(1, preferred_count, math.ceil(n_rows / MAX_SHARD_ROWS))


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so that each can use cores others leave idle."""

    def run_step(step: Callable[[], Any], future: Future) -> None:
        try:
            future.set_result(step())
        except BaseException as error:
            future.set_exception(error)

    futures = [Future() for _ in steps]
    for step, future in zip(steps, futures):
        InheritableThread(run_step, args=(step, future)).start()
    wait(futures)
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
