"""Read and write web archives (WARC 1.1), either uncompressed or with one gzip member per record.

An archive has no index, and a payload may itself contain bytes that look like a record. Parallel reads take three steps:

1. Each task finds every candidate record that starts in its byte range, along with the next record's offset, and
   applies pointer jumping until those offsets leave the range.
2. Pointer jumping across ranges keeps only the candidates that are reachable from offset 0.
3. Each range is read from its verified entry offset, so magic bytes inside a payload are never mistaken for a record.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    with_columns_once,
    repartition_for_compute,
    broadcast_if_small,
    materialize,
    materialize_with_stats,
    aggregate_by,
)
from landlattice.functions.sql import text
from landlattice.llm.corpus import read_table, with_row_keys
from landlattice.sources.files import open_file, qualify_path, write_file
from landlattice.sources.folders import ScratchFolder

SPLIT_BYTES = 8 << 20

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER_END_PATTERN = re.compile(rb"\r\n\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\n(?i:content-length):[ \t]*(\d{1,15})[ \t]*(?=\r\n)"
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\n(?i:content-type:[ \t]*application/http)"
)
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW, _READ_BYTES = 31, 1 << 14

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "header": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def _header_sql(*lines: str) -> str:
    """Return SQL that builds a header from the non-null lines, terminated by a blank line."""
    return rf"binary(concat_ws('\r\n', {', '.join(lines)}, '', ''))"


def _build_warc_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    uuid = "regexp_replace(md5(string(ticket)), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '$1-$2-3$3-8$4-$5')"
    records = with_row_keys(
        pages.select("page_id", "url", "html"),
        ["page_id"],
        int(captured_at.timestamp()),
    ).selectExpr(
        "bigint(row.page_id) AS page_id",
        f"concat('<urn:uuid:', {uuid}, '>') AS record_id",
        r"coalesce(replace(replace(replace(row.url, '\r', '%0D'), '\n', '%0A'), ' ', '%20'), 'about:blank') AS url",
        "binary(coalesce(string(row.html), '')) AS payload",
    )
    records = with_columns_once(records, digest="sha2(payload, 256)")
    first_record_id = (
        "min(struct(page_id IS NULL AS is_unnamed, page_id, record_id)).record_id"
    )
    dedup_candidates = records.where(f"length(payload) >= {min_revisit_bytes}")
    digest_groups = aggregate_by(
        dedup_candidates, ["digest"], first=first_record_id, copies="count(1)"
    )
    records = records.join(
        broadcast_if_small(digest_groups.where("copies > 1").drop("copies")),
        "digest",
        "left",
    )
    records = with_columns(
        records,
        refers_to="nullif(first, record_id)",
        http=_header_sql(
            "'HTTP/1.1 200 OK'",
            f"'Content-Type: {_HTML_CONTENT_TYPE}'",
            "'Content-Length: ' || length(payload)",
        ),
    )
    records = with_columns(
        records, block="IF(refers_to IS NULL, concat(http, payload), http)"
    )
    header = _header_sql(
        "'WARC/1.1'",
        "'WARC-Type: ' || IF(refers_to IS NULL, 'response', 'revisit')",
        "'WARC-Record-ID: ' || record_id",
        f"'WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "'WARC-Target-URI: ' || url",
        "'WARC-Payload-Digest: sha256:' || digest",
        "'WARC-Refers-To: ' || refers_to",
        f"IF(refers_to IS NULL, NULL, 'WARC-Profile: {_REVISIT_PROFILE}')",
        "'Page-ID: ' || page_id",
        "'Content-Type: application/http; msgtype=response'",
        "'Content-Length: ' || length(block)",
    )
    return records.selectExpr(f"concat({header}, block, X'0D0A0D0A') AS record")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = False,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url``, ``html`` row and return a file table of the new archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` becomes a
    response record and the rest become revisit records that refer to it. Each task writes one archive atomically, so
    retries do not create duplicates.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL becomes ``about:blank``; spaces and
    line breaks in URLs are percent-encoded. Null IDs sort last and are omitted from the header. Duplicate rows each get
    a record, and deduplication keeps only one as the response. Other columns are ignored. Empty input produces no files.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)

    def write_partition(batches):
        records = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        if (first_record := next(records, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
            encode = partial(zlib.compress, wbits=_GZIP_WINDOW) if compress else bytes
            write_file(
                f"{output_dir}/{name}", map(encode, chain([first_record], records))
            )
            with open_file(f"{output_dir}/{name}") as stream:
                yield pa.record_batch(
                    {
                        "name": [name],
                        "path": [f"{output_dir}/{name}"],
                        "length": [stream.seek(0, 2)],
                    }
                )

    records = _build_warc_records(
        pages, min_revisit_bytes, captured_at or datetime.now(UTC)
    )
    return materialize(
        records.mapInArrow(write_partition, "name string, path string, length bigint")
    )


def _read_gzip_record(stream: BinaryIO, offset: int) -> tuple[bytes, int] | None:
    """Return the record in the gzip member at ``offset`` and the member's end offset, or None if invalid."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    record = bytearray()
    stream.seek(offset)
    try:
        while (
            not decompressor.eof
            and b"WARC/".startswith(record[:5])
            and (chunk := stream.read(_READ_BYTES))
        ):
            record += decompressor.decompress(chunk)
    except zlib.error:
        return None
    return (
        (bytes(record), stream.tell() - len(decompressor.unused_data))
        if decompressor.eof and _MAGIC.match(record)
        else None
    )


def _read_to_header_end(stream: BinaryIO, data: bytes, start: int) -> bytes:
    """Extend ``data`` from the stream until it includes the end of the header that begins at ``start``.

    Headers have no length limit. Scanning for the terminator first avoids buffering an unterminated header in memory.
    """
    resume_offset = stream.tell()
    window = data[start:]
    while not _HEADER_END_PATTERN.search(window):
        if not (
            chunk := stream.read(
                1024 if stream.tell() == resume_offset else _READ_BYTES
            )
        ):
            return data
        window = window[-3:] + chunk
    bytes_scanned = stream.tell() - resume_offset
    stream.seek(resume_offset)
    return data + stream.read(bytes_scanned)


def _read_uncompressed_record(
    stream: BinaryIO, offset: int
) -> tuple[bytes, int] | None:
    """Return the uncompressed record at ``offset`` and its end offset, or None if invalid or truncated."""
    file_size = stream.seek(0, 2)
    stream.seek(offset)
    data = _read_to_header_end(stream, b"", 0)
    terminator = _MAGIC.match(data) and _HEADER_END_PATTERN.search(data)
    if not terminator or not (
        length_match := _CONTENT_LENGTH_PATTERN.search(data, 0, terminator.end())
    ):
        return None
    end = terminator.end() + int(length_match[1]) + 4
    return (
        (data[:end] + stream.read(max(end - len(data), 0)), offset + end)
        if offset + end <= file_size
        else None
    )


def _find_match_offsets(pattern: re.Pattern, data: bytes) -> np.ndarray:
    return np.array([match.start() for match in pattern.finditer(data)], np.int64)


def _candidates(path: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and next-record offset of each candidate record that starts in a byte range."""
    with open_file(path) as stream:
        stream.seek(start)
        data = stream.read(end - start + 16)
        magic_offsets = _find_match_offsets(
            _GZIP_MAGIC if path.endswith(".gz") else _MAGIC, data
        )
        magic_offsets = magic_offsets[magic_offsets < end - start]
        if path.endswith(".gz"):
            members = [
                (pos, member[1])
                for pos in (start + magic_offsets).tolist()
                if (member := _read_gzip_record(stream, pos))
            ]
            return tuple(np.array(members, np.int64).reshape(-1, 2).T.copy())
        data = (
            _read_to_header_end(stream, data, int(magic_offsets[-1]))
            if len(magic_offsets)
            else data
        )
    length_fields = np.array(
        [
            (match.start(), int(match[1]))
            for match in _CONTENT_LENGTH_PATTERN.finditer(data)
        ]
        + [(len(data), 0)]
    )
    header_ends = np.append(_find_match_offsets(_HEADER_END_PATTERN, data), len(data))
    (field_offset, length), header_end = (
        length_fields[np.searchsorted(length_fields[:, 0], magic_offsets)].T,
        header_ends[np.searchsorted(header_ends, magic_offsets)],
    )
    has_valid_header = (field_offset < header_end) & (header_end < len(data))
    return (
        start + magic_offsets[has_valid_header],
        start + (header_end + 4 + length + 4)[has_valid_header],
    )


def _scan_ranges(batches):
    """Yield the candidates whose chain exits their byte range, with the first offset past the range as ``landing``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        offset, next_offset = _candidates(row["path"], row["start"], row["end"])
        next_idx = np.minimum(np.searchsorted(offset, next_offset), len(offset) - 1)
        last_idx = np.where(
            offset[next_idx] == next_offset, next_idx, np.arange(len(offset))
        )
        while not np.array_equal(last_idx, jump_idx := last_idx[last_idx]):
            last_idx = jump_idx
        exits_range = next_offset[last_idx] >= row["end"]
        file_ids = np.full(np.count_nonzero(exits_range), row["file"])
        yield pa.record_batch(
            {
                "file": file_ids,
                "offset": offset[exits_range],
                "landing": next_offset[last_idx][exits_range],
            }
        )


def _find_reachable_hops(hops: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the hops reachable from offset 0 in each file. Each pointer-jumping pass doubles the distance covered."""
    targets = hops.selectExpr(
        "file", "explode(array(0L, landing)) AS offset"
    ).distinct()
    candidate_hops = hops.join(targets.hint("merge"), ["file", "offset"], "left_semi")
    state = materialize(
        with_columns(candidate_hops, jump="landing", is_reached="offset = 0")
    )
    for _ in range(max(max_chain_length - 1, 1).bit_length()):
        reached_offsets = state.where("is_reached").selectExpr(
            "file", "jump AS offset", "true AS is_marked"
        )
        next_jumps = state.selectExpr("file", "offset AS jump", "jump AS further")
        joined = state.join(reached_offsets.hint("merge"), ["file", "offset"], "left")
        joined = joined.join(next_jumps.hint("merge"), ["file", "jump"], "left")
        is_reached = "is_reached OR is_marked IS NOT NULL AS is_reached"
        state = materialize(
            joined.selectExpr(
                "file", "offset", "landing", "further AS jump", is_reached
            )
        )
    return state.where("is_reached")


def _iter_records(path: str, offset: int, end: int) -> Iterator[dict]:
    read_record = (
        _read_gzip_record if path.endswith(".gz") else _read_uncompressed_record
    )
    with open_file(path) as stream:
        while offset < end:
            if not (result := read_record(stream, offset)):
                yield {
                    "path": path,
                    "offset": offset,
                    "problem": "no whole record; the rest of the file is unread",
                }
                return
            header, _, block = result[0].partition(b"\r\n\r\n")
            payload = (
                block[:-4].partition(b"\r\n\r\n")[2]
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else block[:-4]
            )
            error = (
                None
                if block.endswith(b"\r\n\r\n")
                else "the record does not end where it says"
            )
            header = header.decode(errors="replace")
            yield {
                "path": path,
                "offset": offset,
                "header": header,
                "payload": payload,
                "problem": error,
            }
            offset = result[1]


def _read_ranges(batches):
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield pa.RecordBatch.from_pylist(
            list(_iter_records(row["path"], row["entry"], row["end"])), _RECORD_SCHEMA
        )


def header_field_sql(name: str) -> str:
    """Return SQL that extracts a field from a record's ``header``, or null if the field is missing or empty."""
    pattern = text(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)")
    return f"nullif(regexp_extract(header, {pattern}, 1), '')"


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the archives in a file table in splits of ``split_bytes``. Paths ending in ``.gz`` are read as gzip.

    Returns ``path``, ``offset``, the raw ``header``, the ``payload`` (without any HTTP header), ``record_type``,
    ``record_id``, ``target_uri``, ``refers_to`` and ``problem``. A corrupt or truncated file yields the records before
    the error, plus one row with ``problem`` set and no record data. Duplicate paths are read once. Empty files, missing
    files and empty input produce no rows. Headers and payloads have no length limit. Other columns are ignored.
    """
    unique_files = aggregate_by(
        files.where("path IS NOT NULL AND length > 0"), ["path"], length="max(length)"
    )
    archives = materialize_with_stats(
        with_columns(unique_files, file="monotonically_increasing_id()"),
        longest="coalesce(max(length), 0)",
    )
    ranges = archives.df.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    ranges = repartition_for_compute(
        with_columns(ranges, end=f"least(start + {split_bytes}L, length)"),
        "file",
        "start",
    )
    hops = materialize(
        ranges.mapInArrow(_scan_ranges, "file bigint, offset bigint, landing bigint")
    )

    entry_offsets = _find_reachable_hops(
        hops, -(-archives.figures["longest"] // split_bytes)
    ).selectExpr("file", "landing AS entry")
    entries_with_paths = entry_offsets.union(archives.df.selectExpr("file", "0L")).join(
        archives.for_join(), "file"
    )
    entries = entries_with_paths.where("entry < length")
    entries = with_columns(
        entries, end=f"least((entry div {split_bytes}L + 1) * {split_bytes}L, length)"
    )
    schema = "path string, offset bigint, header string, payload binary, problem string"
    return with_columns(
        repartition_for_compute(entries, "file", "entry").mapInArrow(
            _read_ranges, schema
        ),
        record_type=header_field_sql("WARC-Type"),
        record_id=header_field_sql("WARC-Record-ID"),
        target_uri=header_field_sql("WARC-Target-URI"),
        refers_to=header_field_sql("WARC-Refers-To"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, read them back and return each page's record metadata."""
    records = read_warc(
        write_warc(
            read_table(spark, data_dir, "pages"), ScratchFolder(spark, "archives").path
        )
    )
    metadata = materialize(
        records.selectExpr(
            f"IF(problem IS NULL, bigint({header_field_sql('Page-ID')}), raise_error(path || ': ' || problem)) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "coalesce(refers_to, record_id) AS response",
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    combined = responses.unionByName(
        revisits.join(originals.hint("merge"), "response", "left"),
        allowMissingColumns=True,
    )
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""
