"""Column-level profiling statistics for tables."""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnull,
    length,
    posexplode,
    stddev_samp,
    when,
)

from offerloom.functions.numeric import normalise_negative_zero
from offerloom.operators.quantiles import compute_exact_quantiles
from offerloom.runtime import create_small_df

NUMERIC_TYPES = ("int", "double")


def aggregate_statistics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute several global aggregates in one pass, as rows of ``statistic`` and ``value``."""
    wide_df = df.select(
        [agg_expr.cast("double").alias(name) for name, agg_expr in aggregates.items()]
    )
    return wide_df.unpivot([], list(aggregates), "statistic", "value")


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null counts, mean, stddev, min, max and exact quartiles of each int or double column."""
    numeric_tables = {
        name: table.select(
            [col(c).cast("double") for c, t in table.dtypes if t in NUMERIC_TYPES]
        )
        for name, table in tables.items()
    }
    unpivoted_df = _unpivot_tables(numeric_tables)
    n_missing = F.count("*") - F.count("value")
    stats_df = unpivoted_df.groupBy("column_no").agg(
        F.count("*").alias("n_rows"),
        n_missing.alias("n_missing"),
        (n_missing / F.count("*")).alias("missing_rate"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("largest"),
    )
    quartiles_df = compute_exact_quantiles(
        unpivoted_df, "column_no", "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    return (
        _columns(numeric_tables)
        .join(stats_df, "column_no", "left")
        .join(quartiles_df, "column_no", "left")
        .fillna(0, ["n_rows", "n_missing"])
        .withColumn("max_value", col("largest"))
        .drop("column_no", "is_text", "largest")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls and distinct values of each column, and the characters in string columns."""

    def cast_to_string(name: str, dtype: str) -> Column:
        value = normalise_negative_zero(col(name)) if dtype == "double" else col(name)
        return value.cast("string").alias(name)

    string_tables = {
        name: t.select([cast_to_string(*field) for field in t.dtypes])
        for name, t in tables.items()
    }
    count = col("count")
    counts_df = (
        _unpivot_tables(string_tables)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(isnull("value"), count)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.sum(length("value") * count).alias("total_chars"),
        )
    )
    return (
        _columns(tables)
        .join(counts_df, "column_no", "left")
        .withColumn("total_chars", when(col("is_text"), col("total_chars")))
        .fillna(0)
        .drop("column_no", "is_text")
    )


def _columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one metadata row per column, numbered consecutively across all tables."""
    columns = [
        (name, c, dtype == "string")
        for name, t in tables.items()
        for c, dtype in t.dtypes
    ]
    return create_small_df(
        next(iter(tables.values())).sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, is_text boolean",
    )


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the tables into rows of ``column_no`` (as assigned by ``_columns``) and ``value``."""
    offsets = accumulate([len(table.columns) for table in tables.values()], initial=0)
    unpivoted_dfs = [
        table.select(posexplode(array(*table.columns))).select(
            col("pos") + offset, "col"
        )
        for table, offset in zip(tables.values(), offsets)
    ]
    return reduce(DataFrame.union, unpivoted_dfs).toDF("column_no", "value")
