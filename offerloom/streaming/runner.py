"""Helpers for running streaming queries that write to stored tables.

Each checkpoint is stored alongside its table, so a job restarted with the same output folder
resumes where it stopped. Spark may then replay the last micro-batch; all handlers write by key,
which makes replays idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from offerloom.runtime import create_small_df
from offerloom.settings import StreamSettings
from offerloom.sources.store import StoredTable


def run_stream(writer: DataStreamWriter, folder: str, settings: StreamSettings) -> None:
    """Process all available input and stop, or run indefinitely if a trigger interval is set."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    checkpointed_writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    query = checkpointed_writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], None],
    folder: str,
    settings: StreamSettings,
) -> None:
    """Call ``handler`` on each micro-batch of new rows or updated aggregates."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: handler(batch)
    )
    run_stream(writer, folder, settings)


def upsert_aggregate(
    aggregate: DataFrame, table: StoredTable, settings: StreamSettings
) -> DataFrame:
    """Upsert each update of a streaming aggregate into ``table`` and return the table's rows."""
    run_foreach_batch(aggregate, table.upsert, table.folder, settings)
    return read_or_empty(table, aggregate.schema.toDDL())


def read_or_empty(table: StoredTable, schema: str) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has been written yet."""
    return table.read() if table.exists() else create_small_df(table.spark, [], schema)
