"""Deduplicate the CRM event stream."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from offerloom.operators.duplicates import event_fingerprint
from offerloom.settings import StreamSettings
from offerloom.sources.schemas import EVENT_COLUMNS
from offerloom.streaming.runner import run_stream


def write_deduplicated_log(
    events: DataFrame, folder: str, settings: StreamSettings
) -> DataFrame:
    """Append the first occurrence of each event to ``folder`` exactly once, and return the log.

    Duplicates can arrive months later, so no watermark can bound the state. Instead, the state
    holds only a 16-byte fingerprint per event.
    """
    fingerprinted_df = events.select(
        "interaction_id", *EVENT_COLUMNS, event_fingerprint()
    )
    # Spark shuffles a stream before deduplicating it, so a heavily duplicated event would skew one
    # task. Deduplicate within each Arrow batch first.
    is_first_in_batch = arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()
    deduplicated_df = (
        fingerprinted_df.filter(is_first_in_batch("event"))
        .dropDuplicates(["event"])
        .drop("event")
    )
    run_stream(
        deduplicated_df.writeStream.format("parquet").option("path", folder),
        folder,
        settings,
    )
    return events.sparkSession.read.schema(deduplicated_df.schema).parquet(folder)


def _is_first_occurrence(keys: pa.Array) -> pa.Array:
    return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))
