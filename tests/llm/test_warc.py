"""Test WARC round trips, including records embedded in payloads and arbitrary split offsets."""

import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from basingrid.llm import jobs, warc
from basingrid.operators import joins
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, read_stored_rows
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    create_df,
    collect_sorted_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, length=None, kind="resource"):
    """Build a WARC record; ``length`` overrides Content-Length to misstate where it ends."""
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def write_archive_files(folder, **files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("split_bytes", [97, 1000, warc.SPLIT_BYTES])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    blocks = [
        record(b"quoted") * 40,
        b"",
        record(b"ends where the true record does")[:-4],
        record(b"points far ahead", length=700)
        + record(b"and beyond the file", length=10**12),
        b"WARC/1.0\r\n" * 30,
        b"last",
    ]
    folder = write_archive_files(
        tmp_path, **{"a 100%.warc": b"".join(map(record, blocks)), "b": record(b"b")}
    )
    records = collect_sorted_rows(
        warc.read_warc(spark, folder, split_bytes), "path", "offset", "payload"
    )
    assert [payload for *_, payload in records] == [*blocks, b"b"]


def test_gzip_members_embedded_in_uncompressed_members_are_not_parsed(spark, tmp_path):
    blocks = [
        gzip.compress(record(b"inner")) * 9,
        b"\x1f\x8b\x08 no member",
        generate_text(9000).encode(),
    ]
    members = b"".join(
        gzip.compress(record(block), compresslevel=0) for block in blocks
    )
    records = warc.read_warc(
        spark, write_archive_files(tmp_path, packed=members), split_bytes=500
    )
    assert [
        payload for _, payload in collect_sorted_rows(records, "offset", "payload")
    ] == blocks


@pytest.mark.parametrize("split_bytes", [50, 5000])
def test_corruption_is_reported_once_after_valid_records(spark, tmp_path, split_bytes):
    valid_record = record(b"sound")
    # Deliberately corrupt archives.
    files = {
        "cut": valid_record + valid_record[:-9],
        "junk": valid_record + b"junk" + valid_record,
        "other": b"<html>",
    }
    records = warc.read_warc(spark, write_archive_files(tmp_path, **files), split_bytes)
    assert collect_sorted_rows(
        records, F.substring_index("path", "/", -1), "offset", "record_type"
    ) == [
        ("cut", 0, "resource"),
        ("cut", len(valid_record), warc.DAMAGED_RECORD_TYPE),
        ("junk", 0, "resource"),
        ("junk", len(valid_record), warc.DAMAGED_RECORD_TYPE),
        ("other", 0, warc.DAMAGED_RECORD_TYPE),
    ]


def test_written_record_conforms_to_warc_format(spark, output):
    pages = create_df(spark, [(7, "http://example.com/\r\nX: y", "é")], PAGES_SCHEMA)
    warc.write_warc(pages, output, F.lit(datetime(2024, 2, 29, 23, 59, tzinfo=UTC)))
    content = b"".join(path.read_bytes() for path in Path(output).glob("part-*"))
    warc_header, http_header, payload, remainder = content.split(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, payload.decode(), remainder) == ("WARC/1.1", "é", b"")
    assert fields["WARC-Date"] == "2024-02-29T23:59:00Z"
    assert fields["WARC-Target-URI"] == "http://example.com/%0D%0AX: y"
    assert (
        fields["WARC-Payload-Digest"] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    )
    assert int(fields["Content-Length"]) == len(http_header) + 4 + len(payload)
    assert len(fields["WARC-Record-ID"]) == len("<urn:uuid:>") + 36


def assert_job_matches_sql(spark, folder, pages):
    add_parquet_file(folder, "pages", pages)
    expected = duckdb.connect().register("pages", pages).sql(jobs.ARCHIVED_PAGES_SQL)
    assert (
        collect_sorted_rows(jobs.archive_pages(spark, str(folder)))
        == expected.order("all").fetchall()
    )


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_duplicate_payloads_become_revisit_records_of_lowest_page_id(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "e" * 99,
        record(b"quoted").decode() * 3,
    ] * 2
    rows = [
        (-n, None, html) for n, html in enumerate(payloads + [generate_text(30)] * 600)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, "http://example.com/" + "long/" * 3000, generate_text(30)),
    ]
    pages = create_arrow_table(
        [(*row, "theirs") for row in rows], f"{PAGES_SCHEMA}, digest string"
    )
    assert_job_matches_sql(spark, tmp_path, pages)


def test_job_matches_sql_on_sample_and_empty_input(spark, data_dir, tmp_path):
    for name, rows in (("given", read_stored_rows(data_dir, "pages")), ("none", [])):
        assert_job_matches_sql(
            spark, tmp_path / name, create_arrow_table(rows, PAGES_SCHEMA)
        )
