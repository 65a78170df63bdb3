"""The archives here, also the damaged and the nested ones, are made up for the tests."""

import gzip
import hashlib
from collections import Counter

import pytest

from landlattice.llm.warc import (
    ARCHIVED_PAGES_SQL,
    archived_pages,
    header_field_sql,
    read_warc,
    write_warc,
)
from landlattice.sources.files import list_files
from tests.llm.texts import collect_multiset


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\ncontent-length:  %d\r\nWARC-Type: resource\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS row")


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_reads_only_contiguous_top_level_records(spark, tmp_path, split_bytes):
    nested_records = record(b"inner") * 5
    # The second block's last nested record ends exactly where the next top-level record starts.
    truncated_record = record(b"x" * 999)[:70]
    blocks = [
        b"",
        nested_records[:-4],
        record(nested_records),
        b"WARC/1.1\r\n" * 30,
        gzip.compress(nested_records) * 3,
        truncated_record,
    ] * 2
    raw_records = list(map(record, blocks))
    gzip_members = [
        gzip.compress(raw_record, compresslevel=0) for raw_record in raw_records
    ]
    files = {
        "whole.warc": b"".join(raw_records),
        "whole.warc.gz": b"".join(gzip_members),
        "cut.warc": b"".join(raw_records[:3])[:-9],
        "cut.warc.gz": b"".join(gzip_members[:5])[:-9],
        "broken.warc": raw_records[0] + b"?" + b"".join(raw_records),
        "other.warc": b"no archive " + nested_records,
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    files_df = list_files(spark, str(tmp_path))
    actual = {}
    for row in (
        read_warc(files_df.union(files_df), split_bytes).orderBy("offset").collect()
    ):
        actual.setdefault(row.path.rpartition("/")[2], []).append(
            "problem" if row.problem else bytes(row.payload)
        )
    assert actual == {
        "whole.warc": blocks,
        "whole.warc.gz": blocks,
        "cut.warc": [*blocks[:2], "problem"],
        "cut.warc.gz": [*blocks[:4], "problem"],
        "broken.warc": [b"", "problem"],
        "other.warc": ["problem"],
    }


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_revisits(spark, tmp_path, compress):
    duplicate_html = "é" * 50
    nested_records = record(b"inner").decode() * 9
    rows = [
        (page_id, f"http://example.com/{page_id}", duplicate_html)
        for page_id in range(20, 0, -1)
    ] + [(1, "http://example.com/1", duplicate_html)]
    rows += [
        (None, "u", duplicate_html),
        (30, None, None),
        (31, "", ""),
        (32, "a\r\nContent-Length: 0\r\n\r\n b", nested_records),
    ]
    rows += [
        (33, "u", "x" * 99),
        (34, "u", "x" * 99),
        (35, "u" * 9000, "\r\n\r\nlong " * 20_000),
    ]
    records = read_warc(
        write_warc(make_pages_df(spark, rows), str(tmp_path), compress),
        split_bytes=4096,
    )
    fields = (
        f"{header_field_sql('Page-ID')} AS id",
        f"{header_field_sql('WARC-Payload-Digest')} AS digest",
    )
    records_by_id = {
        row.record_id: row for row in records.selectExpr("*", *fields).collect()
    }

    resolved = [
        (row, bytes(records_by_id[row.refers_to or row.record_id].payload))
        for row in records_by_id.values()
    ]
    assert Counter(
        (row.id and int(row.id), payload) for row, payload in resolved
    ) == Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert all(
        row.digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        and not row.problem
        for row, payload in resolved
    )
    revisits = [row for row in records_by_id.values() if row.record_type == "revisit"]
    assert len(revisits) == 21 and all(
        records_by_id[row.refers_to].id == "1" and not row.payload for row in revisits
    )
    assert {"about:blank", "a%0D%0AContent-Length:%200%0D%0A%0D%0A%20b"} < {
        row.target_uri for row in records_by_id.values()
    }


def test_round_trip_with_empty_input(spark, tmp_path):
    assert read_warc(write_warc(make_pages_df(spark, []), str(tmp_path))).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert collect_multiset(archived_pages(spark, corpus_dir)) == Counter(
        corpus_sql(ARCHIVED_PAGES_SQL)
    )


def test_matches_sequential_reader_with_oversized_header(spark, tmp_path):
    rows = [
        (
            page_id,
            "https://example.com/" + "x" * (40 << 20) * (page_id == 1),
            f"<p>{page_id % 3}</p>" * 20,
        )
        for page_id in range(6)
    ]
    files_df = write_warc(make_pages_df(spark, rows).coalesce(1), str(tmp_path))
    expected = []
    for path in tmp_path.glob("*.warc"):
        remaining = path.read_bytes()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"Content-Length: ")[2])
            expected.append(
                (
                    len(header),
                    remaining[:length].partition(b"\r\n\r\n")[2].decode(),
                    None,
                )
            )
            remaining = remaining[length + 4 :]
    assert len(expected) == len(rows)
    assert collect_multiset(
        read_warc(files_df).selectExpr("length(header)", "string(payload)", "problem")
    ) == Counter(expected)
