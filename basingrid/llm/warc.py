"""Write web pages as WARC archives (ISO 28500), and read archives of any size in parallel.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded
in a payload, so reading takes three steps. First, tasks scan their splits for candidate record
offsets and the offset of the record that would follow each. Pointer jumping then finds the
candidates reachable from the start of the file, which are the real records. Finally, tasks read
only those records.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.texts import text_or_empty
from basingrid.operators.joins import adaptive_join
from basingrid.schemas import as_arrow
from basingrid.sources.files import open_file
from basingrid.workspace import IterationCheckpoint, materialize, get_parallelism

SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 16

# Record type of the placeholder row emitted for the unreadable remainder of a file.
DAMAGED_RECORD_TYPE = "damaged"

_BLANK_LINE = b"\r\n\r\n"
_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_HEADER_PATTERN = rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINKS_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORDS_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, payload binary"
)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header from the non-null fields, including the trailing blank line."""
    field_lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *field_lines, F.lit("\r\n"))


def _build_record_id(page_id_col: str) -> Column:
    md5_hex = F.md5(F.concat_ws(":", page_id_col, "digest"))
    urn_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", urn_template)


def build_warc_records(
    pages: DataFrame, fetched_at: Column, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialise each ``(page_id, url, html)`` row as a WARC record without its closing blank line.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records that refer to it. All other
    rows are responses, including rows with a null id and duplicates of the lowest id. Null html
    becomes an empty payload, and a null URL becomes ``about:blank``.
    """
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fetch_time = F.coalesce(fetched_at, F.timestamp_seconds(F.lit(0)))
    fetch_time_utc = F.convert_timezone(None, F.lit("UTC"), fetch_time)
    hashed_pages = pages.select(
        "page_id",
        F.coalesce(escaped_url, F.lit("about:blank")).alias("url"),
        F.date_format(fetch_time_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        text_or_empty("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    originals = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    is_revisit = F.expr("(page_id > original) is true")
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_headers),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    return (
        adaptive_join(
            hashed_pages, originals, ["digest"], "left", spread_by=["page_id"]
        )
        .withColumn("block", block)
        .select(
            F.concat(_format_header("WARC/1.1", warc_headers), "block").alias("record")
        )
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write the output of ``build_warc_records`` to a new folder, one archive per task.

    ``fetched_at`` defaults to the current timestamp. Output goes through Spark's text writer, so
    task retries do not leave duplicates.
    """
    fetched_at = F.current_timestamp() if fetched_at is None else fetched_at
    records = build_warc_records(pages, fetched_at, min_revisit_bytes)
    records.write.text(folder, lineSep=_BLANK_LINE.decode())


class _ArchiveSplit:
    """An in-memory byte range of an archive. Its last record may extend past the range."""

    def __init__(self, file: pa.NativeFile, start: int, split_bytes: int):
        self.file = file
        self.size = file.size()
        self.start = start
        self.end = min((start // split_bytes + 1) * split_bytes, self.size)
        self.data = file.read_at(self.end - start + len(_MAGIC), start)
        self.is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._header = regex.compile(_HEADER_PATTERN)

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self.data):
            return self.data[buffer_offset : buffer_offset + size]
        return self.file.read_at(min(size, self.size - offset), offset)

    def _parse_header(self, data: bytes) -> tuple[dict[str, str], int, int] | None:
        """Return (fields by lowercase name, block start, record end), or None if invalid."""
        if not (header := self._header.match(data)):
            return None
        unfolded = (
            header[0]
            .decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        parts = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
        fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 19):
            return None
        return fields, header.end(), header.end() + int(length) + len(_BLANK_LINE)

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Decompress the gzip member at ``offset`` and return its content and end offset.

        The end offset is None if the member is corrupt or truncated.
        """
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._read(offset, 1 << 14)):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return b"", None
        return b"".join(parts), (
            offset - len(decompressor.unused_data) if decompressor.eof else None
        )

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no record can start at ``offset``."""
        if self.is_gzip:
            return self._inflate(offset)[1]
        read_size = 1024
        while (
            len(data := self._read(offset, read_size)) == read_size
            and _BLANK_LINE not in data
        ):
            if not self._header.match(data, partial=True):
                return None
            read_size *= 4
        parsed = self._parse_header(data)
        return (
            offset + parsed[2] if parsed and offset + parsed[2] <= self.size else None
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, successor)`` for every candidate record in the split."""
        magic = _GZIP_MAGIC if self.is_gzip else _MAGIC
        pos = -1
        while 0 <= (pos := self.data.find(magic, pos + 1)) < self.end - self.start:
            if successor := self.successor(self.start + pos):
                yield self.start + pos, successor

    def records(self) -> Iterator[dict]:
        """Yield the records that start in the split, assuming it begins on a record boundary."""
        offset = self.start
        while offset < self.end:
            if self.is_gzip:
                data, successor = self._inflate(offset)
            elif successor := self.successor(offset):
                data = self._read(offset, successor - offset)
            parsed = (
                successor and data.endswith(_BLANK_LINE) and self._parse_header(data)
            )
            if not parsed or parsed[2] != len(data):
                yield {"offset": offset, "record_type": DAMAGED_RECORD_TYPE}
                return
            fields = parsed[0]
            block = data[parsed[1] : -len(_BLANK_LINE)]
            is_http = fields.get("content-type", "").startswith("application/http")
            yield {
                "offset": offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "refers_to": fields.get("warc-refers-to"),
                "url": fields.get("warc-target-uri"),
                "headers": fields,
                "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
            }
            offset = successor


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, _ArchiveSplit]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["path"]) as file:
            yield row["path"], _ArchiveSplit(file, row["offset"], split_bytes)


def _find_candidate_links(split_starts: DataFrame, split_bytes: int) -> DataFrame:
    """Find each candidate record, its ``successor`` and its ``exit`` offset.

    ``exit`` is where the candidate's chain of successors enters a later split. Pointer jumping
    within a split runs locally, leaving only one hop per split for the joins to resolve.
    """
    schema = as_arrow(_LINKS_SCHEMA)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _read_splits(batches, split_bytes):
            offsets, successors = (
                np.array([*split.candidates()], np.int64).reshape(-1, 2).T
            )
            successor_idx = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
            tail_idx = np.where(
                offsets[successor_idx] == successors,
                successor_idx,
                np.arange(len(offsets)),
            )
            while not np.array_equal(next_idx := tail_idx[tail_idx], tail_idx):
                tail_idx = next_idx
            exits = successors[tail_idx]
            exits = pa.array(exits, mask=(exits < split.end) | (exits == split.size))
            yield pa.record_batch(
                [[path] * len(offsets), offsets, successors, exits], schema
            )

    return split_starts.mapInArrow(scan_splits, _LINKS_SCHEMA)


def _find_reachable_offsets(origins: DataFrame, links: DataFrame) -> DataFrame:
    """Return the origins and every ``(path, offset)`` reachable from them through ``exit`` links.

    Uses pointer jumping: each iteration adds the offsets one jump away from those already reached,
    then doubles the length of every jump.
    """
    join_keys = ["path", "offset"]
    jump_columns = ["path", "origin", "offset"]

    def follow_jumps(offsets: DataFrame, jumps: DataFrame) -> DataFrame:
        joined = offsets.join(jumps.hint("shuffle_hash"), join_keys)
        return joined.drop("offset").withColumnRenamed("exit", "offset")

    exit_links = materialize(links.filter("exit is not null").drop("successor"))
    entry_points = (
        exit_links.select("path", F.col("exit").alias("offset"))
        .distinct()
        .union(origins)
    )
    reached = origins
    reached_checkpoint = IterationCheckpoint()
    jumps_checkpoint = IterationCheckpoint()
    jumps = jumps_checkpoint.advance(
        exit_links.join(entry_points.hint("shuffle_hash"), join_keys, "left_semi")
    )
    while not jumps.isEmpty():
        reached = reached_checkpoint.advance(
            reached.unionByName(follow_jumps(reached, jumps))
        )
        doubled_jumps = follow_jumps(jumps.toDF(*jump_columns), jumps)
        jumps = jumps_checkpoint.advance(
            doubled_jumps.select(*jump_columns).toDF(*jumps.columns)
        )
    return reached


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from a folder of WARC archives, either uncompressed or gzipped per record.

    ``payload`` is the record block without its HTTP header, and ``headers`` holds all WARC fields
    keyed by lowercase name. A truncated or non-WARC file yields one row of type ``damaged`` with
    the offset where reading failed. Each task holds ``split_bytes`` and one record at a time; the
    result does not depend on the split size.
    """
    files = spark.read.load(folder, "binaryFile").select("path", "length")
    split_starts = materialize(
        files.selectExpr(
            "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) as offset"
        )
    )
    n_splits = split_starts.count()
    n_tasks = max(
        1, min(n_splits, get_parallelism(spark)), math.ceil(n_splits / SPLITS_PER_TASK)
    )
    links = _find_candidate_links(split_starts.repartition(n_tasks), split_bytes)
    schema = as_arrow(_RECORDS_SCHEMA)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _read_splits(batches, split_bytes):
            rows = [{"path": path, **record} for record in split.records()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    entry_points = _find_reachable_offsets(split_starts.filter("offset = 0"), links)
    return entry_points.repartition(n_tasks).mapInArrow(read_records, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to.

    The struct is null for other records and when the referenced record is not in ``records``.
    ``records`` is scanned three times, so callers should materialize it and keep only the payload
    data they need.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = (
        records.join(referenced_ids.hint("shuffle_hash"), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    return adaptive_join(
        records, originals, ["refers_to"], "left", spread_by=["record_id"]
    )
