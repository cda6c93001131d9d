"""Deterministic hashes, used in place of random numbers and wide composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    explode,
    isnull,
    lit,
    lpad,
    md5,
    pmod,
    sequence,
    substring,
    unhex,
    xxhash64,
)

HASH_NUMBER_RANGE = 16**8


def md5_hash(*parts: Column | str) -> Column:
    """Return the hex MD5 of the parts joined by ``|``, for use as a reproducible random key."""
    return md5(concat_ws("|", *parts))


def md5_hash_number(*parts: Column | str) -> Column:
    """Return the first eight hex digits of the MD5 as a long, uniform below ``HASH_NUMBER_RANGE``."""
    return conv(substring(md5_hash(*parts), 1, 8), 16, 10).cast("long")


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 16-byte hash that identifies a combination of column values.

    Two differently seeded hashes keep the probability of any collision among 1e12 values below
    1e-14. Spark's hash skips nulls, so a null flag for each column is hashed as well.
    """
    null_flags = [isnull(name) for name in columns]
    hashes = [F.hex(xxhash64(lit(seed), *null_flags, *columns)) for seed in (1, 2)]
    return unhex(concat(*[lpad(hex_hash, 16, "0") for hex_hash in hashes]))


def hash_bucket(key: Column | str, n_buckets: Column | int) -> Column:
    """Return a zero-based bucket number for ``key`` that is stable across task retries."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Generate one row for each bucket number that ``hash_bucket`` can return."""
    return explode(sequence(lit(0), lit(n_buckets).cast("int") - 1))
