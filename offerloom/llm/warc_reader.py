"""Read WARC archives in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore only lists candidates: every offset in its split that looks like a record, with the
offset where the next record would start. The real records are those reachable from offset 0.
Pointer jumping finds them in a logarithmic number of steps at two levels: with arrays within each
split and with joins across splits, so the joins handle about one row per split, not one per record.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from offerloom.functions.arrays import search_sorted_ids, to_numpy
from offerloom.llm.staging import materialise_compacted
from offerloom.llm.warc_writer import RESPONSE, REVISIT
from offerloom.operators.joins import salted_join
from offerloom.runtime import materialise, repartition_for_compute

SPLIT_BYTES = 2**23

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_MAGIC_BYTES = 10
_FIELDS = re.compile(rb"(?:(?:[\w.-]+:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_AHEAD = 2**16

_CANDIDATE_SCHEMA = "file string, offset long, successor long, exit long"
_RECORD_SCHEMA = "file string, offset long, fields map<string, string>, payload binary"


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the WARC records at ``path`` as ``file``, ``offset``, ``fields`` and ``payload``.

    Field names are lower-cased. The payload is the record's content block without any HTTP headers,
    and is read in full even if it spans several splits. Empty files yield no records. An archive
    whose record chain does not end at EOF raises ValueError, unless ``allow_damage`` is set, in
    which case the records before the corruption are returned. Archives must be on a file system
    that PyArrow supports, and ``.gz`` files must use the conventional per-record compression.
    """
    listing = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = listing.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    files = materialise(files)
    split_starts = sequence(lit(0).cast("long"), col("size") - 1, lit(split_bytes))
    splits = repartition_for_compute(
        files.select("file", explode(split_starts).alias("start")), "file", "start"
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield _scan_record_candidates(**split, n_bytes=split_bytes)

    candidates = materialise(splits.mapInArrow(scan_splits, _CANDIDATE_SCHEMA))
    entry_points = _find_split_entry_points(candidates)
    if not allow_damage:
        _validate_archives(files, entry_points)
    split = expr(f"offset div {split_bytes}").alias("split")
    split_entry_points = entry_points.select(
        "file", split, col("offset").alias("entry")
    )
    joined = candidates.select("*", split).join(split_entry_points, ["file", "split"])
    # Repartition on a derived key: on the join keys, Spark would reuse the join's few partitions
    # for the expensive read.
    repartitioned = repartition_for_compute(
        joined.withColumn("ticket", xxhash64("file", "split")), "ticket"
    )
    return repartitioned.groupBy("ticket", "file", "split").applyInArrow(
        _read_split_records, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit, with ``columns`` from the response it refers to.

    ``records`` must have ``record_type``, ``record_id`` and ``refers_to``, and is scanned several
    times. ``original`` is null for other record types and for revisits with no matching response.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = records.filter(col("record_type") == RESPONSE)
    originals = responses.groupBy(col("record_id").alias("refers_to"))
    originals = originals.agg(F.max(struct(*columns)).alias("original"))
    revisits = salted_join(
        records.filter(is_revisit), originals, ["refers_to"], "record_id", "left"
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def follow_chains(
    offsets: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Follow successor chains over sorted ``offsets`` using pointer jumping.

    Returns the exit offset of each chain (its first successor not in ``offsets``) and a mask of
    the offsets reachable from the first one.
    """
    successor_indices, is_found = search_sorted_ids(offsets, successors)
    jumps = np.where(is_found, successor_indices, np.arange(len(offsets)))
    is_reached = np.arange(len(offsets)) == 0
    for _ in range(len(offsets).bit_length()):
        is_reached[jumps[is_reached]] = True
        jumps = jumps[jumps]
    return successors[jumps], is_reached


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem.open_input_file(path)


class _SplitBuffer:
    """Buffers one split, reading past its end as needed to parse the last candidate records."""

    def __init__(self, archive: pa.NativeFile, start: int, n_bytes: int):
        self._archive = archive
        self._start = start
        self._n_bytes = n_bytes
        self._data = bytearray(archive.read_at(n_bytes + _READ_AHEAD, start))

    def plain_records(self) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of uncompressed candidate records.

        A candidate has the WARC magic, headers with a Content-Length, a block and a terminator.
        """
        for offset in self._places_of(_MAGIC):
            header_end = _FIELDS.match(self._data, offset + _MAGIC_BYTES).end()
            while self._data.find(b"\n", header_end) < 0 and self._read_on():
                header_end = _FIELDS.match(self._data, header_end).end()
            length_match = _CONTENT_LENGTH.search(self._data, offset, header_end)
            if length_match and self._data.startswith(b"\r\n", header_end):
                block_end = header_end + 2 + int(length_match[1])
                if self._peek(block_end, len(_BLANK_LINE)) == _BLANK_LINE:
                    yield offset, block_end + len(_BLANK_LINE)

    def zipped_records(self) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of valid gzip members that begin with the WARC magic."""
        for offset in self._places_of(_GZIP_MAGIC):
            decompressor = zlib.decompressobj(_GZIP_WINDOW)
            end = offset
            prefix = b""
            with suppress(zlib.error):
                while not decompressor.eof and (data := self._peek(end, _READ_AHEAD)):
                    prefix = (prefix + decompressor.decompress(data))[:_MAGIC_BYTES]
                    end += len(data)
            if decompressor.eof and _MAGIC.match(prefix):
                yield offset, end - len(decompressor.unused_data)

    def _places_of(self, magic: re.Pattern) -> list[int]:
        offsets = (match.start() for match in magic.finditer(self._data))
        return [offset for offset in offsets if offset < self._n_bytes]

    def _peek(self, offset: int, n_bytes: int) -> bytes:
        if offset + n_bytes <= len(self._data):
            return self._data[offset : offset + n_bytes]
        is_before_eof = self._start + offset < self._archive.size()
        return (
            self._archive.read_at(n_bytes, self._start + offset)
            if is_before_eof
            else b""
        )

    def _read_on(self) -> bool:
        chunk = self._peek(len(self._data), len(self._data))
        self._data += chunk
        return bool(chunk)


def _scan_record_candidates(file: str, start: int, n_bytes: int) -> pa.RecordBatch:
    with _open_input_file(file) as archive:
        split = _SplitBuffer(archive, start, n_bytes)
        spans = list(
            split.zipped_records() if file.endswith(".gz") else split.plain_records()
        )
    offsets, successors = start + np.array(spans, np.int64).reshape(-1, 2).T
    return pa.record_batch(
        {
            "file": pa.repeat(file, len(offsets)),
            "offset": offsets,
            "successor": successors,
            "exit": follow_chains(offsets, successors)[0],
        }
    )


def _find_split_entry_points(candidates: DataFrame) -> DataFrame:
    """Return the first real record starting in each split, if any, with its chain's ``exit``."""
    target_offsets = candidates.select(
        "file", explode(array("exit", lit(0))).alias("offset")
    )
    entry_candidates = candidates.join(
        target_offsets.distinct(), ["file", "offset"], "left_semi"
    )
    state = entry_candidates.select(
        "file",
        "offset",
        "exit",
        col("exit").alias("jump"),
        expr("offset = 0 AS is_reached"),
    )
    state = materialise_compacted(state, like=candidates)
    # After n iterations, a chain's first 2**n entry points are marked and each jump spans 2**n.
    while not state.filter("offset = 0 AND jump IS NOT NULL").isEmpty():
        next_jumps = state.select(
            "file", col("offset").alias("jump"), col("jump").alias("further")
        )
        reached_targets = state.filter("is_reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("is_landing")
        )
        joined = state.join(next_jumps, ["file", "jump"], "left")
        joined = joined.join(reached_targets, ["file", "offset"], "left")
        is_reached = coalesce("is_landing", "is_reached").alias("is_reached")
        jump = col("further").alias("jump")
        state = materialise_compacted(
            joined.select("file", "offset", "exit", jump, is_reached), like=state
        )
    return state.filter("is_reached").select("file", "offset", "exit")


def _validate_archives(files: DataFrame, entry_points: DataFrame) -> None:
    chain_ends = entry_points.groupBy("file").agg(F.max("exit").alias("end"))
    corrupt_file = (
        files.join(chain_ends, "file", "left")
        .filter("end IS DISTINCT FROM size")
        .first()
    )
    if corrupt_file:
        raise ValueError(
            f"{corrupt_file.file} has no valid record at byte {corrupt_file.end or 0}"
        )


def _read_split_records(split: pa.Table) -> pa.Table:
    """Read the candidates in one split that are reachable from its verified entry point."""
    file = split["file"][0].as_py()
    entry_offset = split["entry"][0].as_py()
    split = split.filter(to_numpy(split["offset"]) >= entry_offset).sort_by("offset")
    offsets, successors = to_numpy(split["offset"]), to_numpy(split["successor"])
    _, is_record = follow_chains(offsets, successors)
    offsets, successors = offsets[is_record], successors[is_record]
    with _open_input_file(file) as archive:
        data = archive.read_at(successors[-1] - entry_offset, entry_offset)
    records = (
        data[start:stop]
        for start, stop in zip(offsets - entry_offset, successors - entry_offset)
    )
    if file.endswith(".gz"):
        records = (zlib.decompress(member, _GZIP_WINDOW) for member in records)
    fields, payloads = zip(*map(_parse_record, records))
    return pa.table(
        {
            "file": pa.repeat(file, len(offsets)),
            "offset": offsets,
            "fields": pa.array(fields, pa.map_(pa.string(), pa.string())),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if int(fields.get("content-length", -1)) != len(block):
        raise ValueError(
            "A compressed archive must hold each record in a gzip member of its own"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block
