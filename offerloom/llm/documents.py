"""Document identity, and helpers that apply per-document decisions to the underlying rows.

A document is identified by its ``doc_id`` and ``text``. A null id is a valid id and sorts first,
and a null text is treated as empty. Rows that match on both are duplicates of one document.
Operators read only the columns they name, so a table's other columns may have any name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from offerloom.llm.staging import broadcast_if_small, materialise_compacted
from offerloom.runtime import repartition_for_compute

COPIES_AT_ONCE = 10_000


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def document_key(*extra_key_cols: str) -> Column:
    """Return a null-safe join key that identifies a document and sorts by ``doc_id``.

    Rows that differ in any of ``extra_key_cols`` count as different documents.
    """
    text_hash = xxhash64(text_or_empty(), *extra_key_cols)
    return struct("doc_id", text_hash.alias("text_hash")).alias("document")


def replicate_documents(
    documents: DataFrame, plan: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Replicate or drop rows of ``documents`` according to ``plan``, preserving all columns.

    ``plan`` has one row per ``document`` key (built with ``extra_key_cols``), with its current row
    count in ``repeats`` and its target count in ``copies``. Only documents whose count changes are
    joined, so no text is shuffled when there are few changes.
    """
    changes = plan.filter("copies != repeats").select("document", "repeats", "copies")
    changes = materialise_compacted(changes, like=documents)
    rows = documents.select(
        struct("*").alias("row"), document_key(*extra_key_cols)
    ).join(broadcast_if_small(changes), "document", "left")
    if not changes.filter("repeats > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy(to_json("row"))
        )
        deduplicated = (
            rows.filter("repeats > 1")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        other_rows = rows.filter("repeats IS NULL OR repeats = 1")
        rows = other_rows.union(_split_hot_documents(deduplicated.drop("place")))
    explode_copies = explode(
        array_repeat(lit(0), coalesce("copies", lit(1)).cast("int"))
    )
    return rows.select("row", explode_copies).select("row.*")


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row for each ``document`` that ``decisions`` marks as ``kept``."""
    return replicate_documents(
        documents, decisions.withColumn("copies", col("kept").cast("int"))
    )


def _split_hot_documents(rows: DataFrame) -> DataFrame:
    """Split each row's ``copies`` into batches, so a hot document is replicated by many tasks."""
    batch_size = lit(COPIES_AT_ONCE)
    batches = rows.withColumn("first", explode(sequence(lit(0), "copies", batch_size)))
    repartitioned = repartition_for_compute(batches, "document", "first")
    return repartitioned.withColumn(
        "copies", least(col("copies") - col("first"), batch_size)
    ).drop("first")
