"""Join helpers with size-checked broadcasts and salting for skewed keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    reduce,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from offerloom.functions.hashing import explode_buckets, hash_bucket
from offerloom.runtime import materialise, get_task_count

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
PAGE_ROWS = 2_000
SIEVE_WORDS = 2**18
HASHED_ROWS = 50_000

# A key is hot if its row count exceeds the average rows per task, clamped to the first two values.
# The third is the expected number of sampled rows per salt bucket when estimating key frequencies.
MIN_ROWS_PER_SALT = 250
ROWS_PER_SALT = 50_000
SAMPLED_ROWS_PER_SALT = 50

# Any key outside the top MAX_HOT_KEYS by frequency accounts for less than 0.05% of the rows.
MAX_HOT_KEYS = 2_000

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


def collect_if_small(df: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it fits the broadcast limits, otherwise return None.

    At most one row beyond the row limit is fetched. Variable-length columns are sized on the
    executors first, so a DataFrame that has any is read twice and should be cheap or materialised.
    """
    row_limit = (
        MAX_BROADCAST_ROWS if max_rows is None else min(max_rows, MAX_BROADCAST_ROWS)
    )
    variable_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    byte_totals = [
        F.sum(_n_bytes(col(field.name), field.dataType)) for field in variable_fields
    ]
    if (
        byte_totals
        and sum(filter(None, df.agg(*byte_totals).first())) > MAX_BROADCAST_BYTES
    ):
        return None
    rows = df.limit(row_limit + 1).toArrow()
    return (
        rows
        if rows.num_rows <= row_limit and rows.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if it is small; otherwise leave it to shuffle.

    Adaptive query execution only splits skewed partitions if there are no operators between the
    shuffles and the join, which materialising ensures.
    """
    materialised = materialise(df)
    rows = collect_if_small(materialised)
    return materialised if rows is None else _to_broadcast_df(rows, df)


def is_broadcastable(df: DataFrame) -> bool:
    """Check that a narrow DataFrame fits the broadcast row limit, reading only the rows needed."""
    return df.select().offset(MAX_BROADCAST_ROWS).isEmpty()


def narrowed_to(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join a large ``df`` to ``keys``, broadcasting them if small to avoid a shuffle."""
    return df.join(broadcast_if_small(keys), keys.columns, "left_semi")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    """Drop most rows of ``df`` whose ``keys`` are not in ``keys_df``, to reduce a join's shuffle.

    Builds a fixed-size Bloom filter from ``keys_df``, which can always be broadcast. There are no
    false negatives. The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 12), lit(SIEVE_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(hash_part, lit(64)).cast("int")
        )
        for hash_part in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def make_lookup_joiner(
    lookup: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a ``(rows, salt_by)`` function that joins ``lookup``: broadcast if small, else salted."""
    materialised = materialise(lookup)
    collected = collect_if_small(materialised)
    if collected is None:
        return lambda rows, salt_by: salted_join(rows, materialised, keys, salt_by)
    broadcast_lookup = _to_broadcast_df(collected, lookup)
    return lambda rows, _: rows.join(broadcast_lookup, list(keys))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup``, by broadcast if it is small, else by salting."""
    materialised = materialise(lookup)
    collected = collect_if_small(materialised)
    if collected is None:
        return salted_join(materialise(rows), materialised, keys, salt_by, how)
    return rows.join(_to_broadcast_df(collected, lookup), list(keys), how)


def hash_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join (inner or left), to avoid sorting ``rows`` when far larger than ``lookup``.

    The hash table cannot spill, so the partition count scales with the size of ``lookup``, which
    is counted first and should be cheap or materialised.
    """
    n_tasks = max(
        get_task_count(rows.sparkSession), math.ceil(lookup.count() / HASHED_ROWS)
    )
    build_side = lookup.repartition(n_tasks, *keys).hint("shuffle_hash")
    return rows.repartition(n_tasks, *keys).join(build_side, keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    join: Callable[..., DataFrame] = lambda rows, *args: rows.join(*args),
) -> DataFrame:
    """Inner or left ``join`` of ``rows`` to a ``lookup`` with few rows per key, salting hot keys.

    A sampling pass estimates which keys are too frequent for one task. Their rows are salted by
    hashing ``salt_by``, a column that varies within a key, and their lookup rows are replicated
    for each salt. The estimate affects only partitioning, not the result. ``rows`` is read three
    times, so it should be cheap or materialised.
    """
    keys = list(keys)
    key_hash = xxhash64(*keys)
    n_tasks = get_task_count(rows.sparkSession)
    rows_per_salt = min(ROWS_PER_SALT, max(MIN_ROWS_PER_SALT, rows.count() // n_tasks))
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sampled_keys = rows.select(key_hash.alias("digest")).sample(sample_fraction, seed=0)
    key_counts = sampled_keys.groupBy("digest").agg(
        (count("*") / sample_fraction).alias("n")
    )
    hot_keys = (
        key_counts.filter(col("n") > rows_per_salt)
        .orderBy(desc("n"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return join(rows, lookup, keys, how)
    salt_factor = min(math.ceil(hot_keys[0].n / rows_per_salt), 4 * n_tasks)
    n_salts = when(
        key_hash.isin([key.digest for key in hot_keys]), salt_factor
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", hash_bucket(salt_by, n_salts))
    replicated_lookup = lookup.withColumn("_salt", explode_buckets(n_salts))
    return join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def cross_join_options(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``options``, for results that require the full Cartesian product.

    Options that fit in one page, such as the product catalogue, are exploded inline without a
    shuffle. Otherwise options are bucketed into pages and rows into shards, and every shard is
    joined to every page. Both sides are bucketed by a hash of their first column.
    """
    collected = collect_if_small(options, PAGE_ROWS)
    if collected is not None:
        local_options = rows.sparkSession.createDataFrame(
            collected, options.schema
        ).coalesce(1)
        return rows.select(
            "*", inline(local_options.agg(collect_list(struct("*"))).scalar())
        )
    n_pages = math.ceil(options.count() / PAGE_ROWS)
    pages = options.withColumn("_page", hash_bucket(options.columns[0], n_pages))
    return _join_shards_to_pages(rows, pages, n_pages)


def cross_join_pages(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``rows`` with each ``page``, an array of ``options`` to select from within a row.

    If the options fit in one page, the row count and partitioning of ``rows`` are unchanged.
    """
    page = collect_list(struct(*options.columns))
    collected = collect_if_small(options, PAGE_ROWS)
    if collected is not None:
        local_options = rows.sparkSession.createDataFrame(
            collected, options.schema
        ).coalesce(1)
        return rows.withColumn("page", local_options.agg(page).scalar())
    n_pages = math.ceil(options.count() / PAGE_ROWS)
    pages = options.groupBy(hash_bucket(options.columns[0], n_pages).alias("_page"))
    return _join_shards_to_pages(rows, pages.agg(page.alias("page")), n_pages)


def _join_shards_to_pages(rows: DataFrame, pages: DataFrame, n_pages: int) -> DataFrame:
    n_shards = get_task_count(rows.sparkSession)
    return (
        rows.withColumn("_shard", hash_bucket(rows.columns[0], n_shards))
        .withColumn("_page", explode_buckets(n_pages))
        .join(
            pages.withColumn("_shard", explode_buckets(n_shards)), ["_shard", "_page"]
        )
        .drop("_shard", "_page")
    )


def _to_broadcast_df(rows: pa.Table, source_df: DataFrame) -> DataFrame:
    return broadcast(source_df.sparkSession.createDataFrame(rows, source_df.schema))


def _n_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes; fixed-width types count as eight bytes."""
    match kind:
        case StringType() | BinaryType():
            size = octet_length(value)
        case StructType():
            size = sum(
                (_n_bytes(value[field.name], field.dataType) for field in kind), lit(0)
            )
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_LENGTH_TYPES
        ):
            size = reduce(
                value,
                lit(0).cast("long"),
                lambda acc, x: acc + _n_bytes(x, element_type),
            )
        case ArrayType():
            size = 8 * array_size(value).cast("long")
        case _:
            size = lit(8)
    return coalesce(size, lit(0)).cast("long")
