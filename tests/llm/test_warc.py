import gzip
import hashlib

import numpy as np
import pytest

from offerloom.llm import queries
from offerloom.llm.warc_reader import follow_chains, read_archives
from offerloom.llm.warc_writer import write_archives
from offerloom.runtime import create_small_df
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import assert_rows_equal, query


def make_warc_record(payload: bytes, *headers: bytes) -> bytes:
    lines = [
        b"WARC/1.0",
        b"WARC-Type: resource",
        *headers,
        b"content-length: %d" % len(payload),
    ]
    return b"\r\n".join([*lines, b"", payload, b"", b""])


# Synthetic payloads that look like WARC records, to test record boundary detection.
EMBEDDED_RECORDS = (make_warc_record(b"inner") * 40).decode()
FALSE_BOUNDARY_PAYLOADS = [
    EMBEDDED_RECORDS,
    EMBEDDED_RECORDS[:-4],
    "WARC/1.1\r\n" * 50,
    "WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def test_pointer_jumping_skips_offsets_unreachable_from_first():
    offsets = np.array([0, 5, 10, 12, 20, 30])
    successors = np.array([10, 7, 20, 20, 30, 44])
    exit_offsets, is_reachable = follow_chains(offsets, successors)
    assert exit_offsets.tolist() == [44, 7, 44, 44, 44, 44]
    assert offsets[is_reachable].tolist() == [0, 10, 20, 30]


@pytest.mark.parametrize("split_bytes", [701, 2**23])
def test_round_trip_preserves_pages_and_ignores_embedded_records(
    spark, tmp_path, split_bytes
):
    htmls = [
        *FALSE_BOUNDARY_PAYLOADS,
        None,
        "",
        "é\0\r\n\r\n😀",
        prose(0, 30_000),
        *map(prose, range(30), range(30)),
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[6], (None, "http://example.org/" + "x" * 200_000, "a long address")]
    folder = str(tmp_path / "my archives")
    write_archives(
        make_pages_df(spark, [*rows, (90, None, ""), (91, "a\r\nb", "")]), folder
    )
    actual = [
        (
            headers.get("warc-page-id", "None"),
            headers["warc-target-uri"],
            payload.decode(),
        )
        for _, _, headers, payload in read_archives(
            spark, folder, split_bytes
        ).collect()
    ]
    expected = [*rows, (90, "about:blank", ""), (91, "a%0D%0Ab", "")]
    assert_rows_equal(
        actual, [(str(page_id), url, html or "") for page_id, url, html in expected]
    )


def test_truncated_archive_raises_or_returns_valid_prefix(spark, tmp_path):
    valid_prefix = (
        make_warc_record(bytes(range(256)), b"Note: folded", b"\tline")
        + make_warc_record(b"") * 30
    )
    # Deliberately truncate the file inside a payload that contains embedded records.
    (tmp_path / "crawl.warc").write_bytes(
        valid_prefix + make_warc_record(EMBEDDED_RECORDS.encode())[:-100]
    )
    with pytest.raises(
        ValueError, match=f"no valid record at byte {len(valid_prefix)}"
    ):
        read_archives(spark, str(tmp_path), 500)
    rows = (
        read_archives(spark, str(tmp_path), 500, allow_damage=True)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [bytes(range(256))] + [b""] * 30
    assert rows[0].fields["note"] == "folded line"


def test_reads_gzip_records_and_ignores_embedded_members(spark, tmp_path):
    payloads = [
        gzip.compress(make_warc_record(b"inner")) * 30,
        b"\x1f\x8b\x08" * 9,
        prose(0, 30_000).encode(),
    ]
    # At compression level 0, gzip members embedded in a payload appear verbatim in the file.
    members = [
        gzip.compress(make_warc_record(payload), level)
        for level in (0, 6)
        for payload in payloads
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(tmp_path), 1_000).orderBy("offset").collect()
    assert [row.payload for row in rows] == payloads * 2


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, any_limits
):
    htmls = (
        ["é" * 500] * 20
        + ["x" * 999] * 2
        + [None, "", EMBEDDED_RECORDS, EMBEDDED_RECORDS]
    )
    rows = [
        (page_id, "http://example.org/", html) for page_id, html in enumerate(htmls)
    ]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_pages(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(result_df, query(queries.ARCHIVED_PAGES_SQL, tmp_path)[1])
    payload = htmls[0].encode()
    assert result_df.orderBy("page_id").first() == (
        (0, 1_000, hashlib.sha1(payload).hexdigest(), "revisit", 19)
    )
    assert (
        sum(
            path.read_bytes().count(payload)
            for path in tmp_path.glob("archives/part-*")
        )
        == 1
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_archived_pages_matches_reference_sql(spark, medium_data):
    columns, expected = query(queries.ARCHIVED_PAGES_SQL, medium_data)
    result_df = queries.archived_pages(spark, medium_data)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
