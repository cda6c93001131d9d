"""Split large CSV files into records in parallel, with support for multiline fields.

In standard CSV a line starts inside a quoted field if and only if an odd number of quotes precede
it. Each task counts the quotes in its own split, and a prefix sum over a table with one row per
split adds those of the preceding splits. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from offerloom.functions.arrays import to_numpy
from offerloom.operators.joins import broadcast_if_small
from offerloom.runtime import materialise

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_BLANK_LINES = ("", "\r")


@dataclass(frozen=True)
class CsvLines:
    """The lines of CSV files, annotated with their quote state.

    ``turns`` is 1 if the line toggles the state by entering or leaving a quoted field. ``n_turns``
    counts the preceding toggles in the file, and ``split`` and ``serial`` give the line order.
    """

    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvLines":
        n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
        lines = spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
            (n_quotes % 2).alias("turns"),
        )
        counted_df = materialise(
            lines.mapInArrow(_count_quote_toggles, f"{lines.schema.toDDL()}, seen long")
        )
        split_stats = counted_df.groupBy("file", "split").agg(
            F.sum("turns").alias("n"),
            F.min("seen").alias("seen"),
            F.min(when(~col("line").isin(*_BLANK_LINES), col("serial"))).alias("first"),
        )
        running_window = Window.partitionBy("file").orderBy("split")
        split_offsets = split_stats.select(
            "file",
            "split",
            (F.sum("n").over(running_window) - col("n") - col("seen")).alias("shift"),
            when(count("first").over(running_window) == 1, col("first")).alias(
                "header"
            ),
        )
        joined_df = counted_df.join(
            broadcast_if_small(split_offsets), ["file", "split"]
        )
        n_toggles = col("seen") + col("shift")
        is_header = expr("serial <=> header")
        return cls(
            joined_df.withColumns({"n_turns": n_toggles, "is_header": is_header})
        )

    def are_standard(self) -> bool:
        """Return whether quotes only enclose whole fields and all files have the same header."""

        def quote_if_odd(count_expr: str) -> Column:
            return when(expr(count_expr) % 2 == 1, '"').otherwise("")

        balanced_line = concat(
            quote_if_odd("n_turns"), "line", quote_if_odd("n_turns + turns")
        )
        is_valid = balanced_line.rlike(_RECORD_PATTERN) & ~expr(
            "is_header AND turns = 1"
        )
        header = when(col("is_header"), rtrim("line", lit("\r")))
        (is_standard,) = self.lines.agg(
            bool_and(is_valid) & (F.min(header) == F.max(header))
        ).first()
        return bool(is_standard)

    def records(self) -> DataFrame:
        """Return every non-header ``record`` with its ``file``. Assumes ``are_standard`` is true."""
        data_lines = self.lines.filter("NOT is_header")
        is_single_line = expr("turns = 0 AND n_turns % 2 = 0")
        single_line_df = data_lines.filter(
            is_single_line & ~col("line").isin(*_BLANK_LINES)
        ).select("file", "line")
        sorted_lines = sort_array(collect_list(struct("split", "serial", "line")))[
            "line"
        ]
        multiline_groups = data_lines.filter(~is_single_line).groupBy(
            "file", expr("n_turns div 2")
        )
        multiline_df = multiline_groups.agg(
            array_join(sorted_lines, "\n").alias("line")
        ).select("file", "line")
        record = regexp_replace("line", r"\r\z", "").alias("record")
        return single_line_df.union(multiline_df).select("file", record)


def _count_quote_toggles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append ``seen``, the number of quote toggles preceding each line in the partition."""
    running_total = 0
    for batch in batches:
        toggles = to_numpy(batch["turns"]).astype(np.int64)
        yield batch.append_column(
            "seen", pa.array(running_total + np.cumsum(toggles) - toggles)
        )
        running_total += toggles.sum()
