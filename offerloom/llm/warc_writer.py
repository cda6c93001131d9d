"""Write pages as WARC 1.1 archives, using revisit records for duplicate payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    when,
)

from offerloom.llm.documents import text_or_empty
from offerloom.llm.staging import materialise_compacted
from offerloom.operators.joins import is_broadcastable, salted_join

RESPONSE = "response"
REVISIT = "revisit"
MIN_REVISIT_BYTES = 1_000

# WARC extension field that stores the page id.
PAGE_ID_FIELD = "WARC-Page-ID"

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is written as the response and the rest as revisits. Each task writes one uncompressed archive
    through Spark's output committer, so a lost executor leaves no partial file. Files keep Spark's
    part-file names.

    A null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``, and line breaks in a url are percent-encoded. A null id sorts lowest.
    Duplicate rows produce duplicate records, and empty input produces no records.
    """
    payload = text_or_empty("html")
    url = coalesce("url", lit("about:blank"))
    url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("sha256"),
    )
    record_hash = md5(concat_ws(" ", "page_id", "sha256", "url"))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    record_id = concat(lit("<urn:uuid:"), uuid, lit(">"))
    captures = captures.withColumn(
        "capture", struct("page_id", record_id.alias("id"), "url")
    )

    large_captures = captures.filter(octet_length("payload") >= min_revisit_bytes)
    originals = large_captures.groupBy("sha256").agg(
        F.max("capture").alias("original"), count("*").alias("n")
    )
    originals = originals.filter("n > 1").select(
        "sha256", col("original.id").alias("original_id")
    )
    originals = materialise_compacted(originals, like=pages)
    if is_broadcastable(originals):
        joined = captures.join(broadcast(originals), "sha256", "left")
    else:
        joined = salted_join(captures, originals, ["sha256"], "capture", "left")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined.select(_format_record(warc_date)).write.text(
        output_dir, compression="none", lineSep=2 * _CRLF
    )


def _format_record(warc_date: str) -> Column:
    """Format a WARC record, excluding the two CRLFs that terminate it."""
    refers_to = nullif("original_id", col("capture.id"))
    is_revisit = refers_to.isNotNull()
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": col("capture.id"),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            PAGE_ID_FIELD: col("page_id"),
            "WARC-Refers-To": refers_to,
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": octet_length(http_headers).cast("long")
            + octet_length(body),
        },
    )
    return concat(warc_headers, http_headers, body)


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_CRLF, lit(start_line), *lines, lit(_CRLF))
