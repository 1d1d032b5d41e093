"""Versioned output tables backed by immutable files.

Each write goes to a new subfolder ``v<version>-<id>`` of the table path and is committed only once
Spark writes its ``_SUCCESS`` marker there. An interrupted job therefore exposes no partial output,
earlier versions stay readable, and committed files are never renamed or deleted, which suits
object stores. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basingrid.operators.joins import adaptive_join
from basingrid.session import has_raster_columns, read_with_batch_size
from basingrid.sources.files import HadoopFolder

log = logging.getLogger(__name__)

LATEST = "latest"

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+(-upsert|-from(\d+))?")
_SCHEMA_FILE = "_schema.json"


class Snapshot(NamedTuple):
    """A table's rows and the version they were read at."""

    rows: DataFrame
    version: int


class _Commit(NamedTuple):
    """A folder covering versions ``first`` to ``version``; a full snapshot if ``first`` is 0."""

    first: int
    version: int
    folder: str


def _get_raster_layers(schema: StructType) -> list[str]:
    raster_types = ("array<float>", "array<double>")
    return [
        field.name for field in schema if field.dataType.simpleString() in raster_types
    ]


def _get_write_options(schema: StructType) -> dict[str, str]:
    """Return options that enable ``_SUCCESS`` and tune Parquet for large, high-cardinality rows."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    for layer in _get_raster_layers(schema):
        options |= {
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }
        for setting in (
            "enable.dictionary",
            "column.statistics.enabled",
            "size.statistics.enabled",
        ):
            options[f"parquet.{setting}#{layer}.list.element"] = "false"
    return options


class VersionedTable:
    """A table in which every version is a full snapshot.

    ``version_zero`` lets existing data serve as the first version without being copied.
    """

    _WRITES_ARE_WHOLE = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        version_zero: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._version_zero = version_zero
        self._root = HadoopFolder(spark, self.path)

    def _parse(self, match: re.Match) -> _Commit:
        is_full_snapshot = self._WRITES_ARE_WHOLE and not match[2]
        return _Commit(
            0 if is_full_snapshot else int(match[3] or match[1]),
            int(match[1]),
            match[0],
        )

    def _started(self) -> list[_Commit]:
        """List all commit attempts, newest first, breaking ties by widest version range."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._root.names("v*"))
        )
        return sorted(
            map(self._parse, matches), key=lambda commit: (-commit.version, commit)
        )

    def _is_finished(self, commit: _Commit) -> bool:
        return self._root.has(f"{commit.folder}/_SUCCESS")

    def _finished(
        self, max_version: float = math.inf, skip_covered: bool = False
    ) -> Iterator[_Commit]:
        """Yield one completed commit per version, newest first."""
        for commit in self._started():
            if commit.version <= max_version and self._is_finished(commit):
                max_version = (commit.first if skip_covered else commit.version) - 1
                yield commit

    def _resolve(self, version: int | str) -> _Commit:
        target_version = math.inf if version == LATEST else int(version)
        commit = next(self._finished(target_version), None)
        if commit is None or target_version not in (math.inf, commit.version):
            raise LookupError(f"{self.path} has no finished version {version!r}")
        return commit

    def _schema(self, commit: _Commit) -> StructType:
        schema_json = self._root.read_text(f"{commit.folder}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json))

    def _load(self, *commits: _Commit, **metadata_columns: Column) -> DataFrame:
        return self._scan(
            [commit.folder for commit in commits],
            self._schema(commits[0]),
            **metadata_columns,
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, **metadata_columns: Column
    ) -> DataFrame:
        """Read folders, adding columns derived from ``_metadata``, which only the scan exposes."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        return read_with_batch_size(
            self.spark,
            lambda session: session.read.load(paths, self._format, schema).withColumns(
                metadata_columns
            ),
            raster_rows=has_raster_columns(schema),
        )

    def _next_version(self) -> int:
        latest_commit = next(self._finished(), None)
        return (
            latest_commit.version + 1
            if latest_commit
            else int(self._version_zero is not None)
        )

    def _save(
        self,
        rows: DataFrame,
        version: int,
        partition_by: Sequence[str] = (),
        suffix: str = "",
    ) -> _Commit:
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}{suffix}"
        # Store the schema to preserve leading zeros in partition values and keep empty tables readable.
        self._root.create_text(f"{folder}/{_SCHEMA_FILE}", rows.schema.json())
        rows.write.options(**_get_write_options(rows.schema)).save(
            f"{self.path}/{folder}", self._format, "append", list(partition_by) or None
        )
        return self._parse(_VERSION_FOLDER_PATTERN.fullmatch(folder))

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return any(self._finished())

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return sorted(commit.version for commit in self._finished())

    def location(self, version: int | str = LATEST) -> str:
        """Return the folder containing a version's files, for external readers."""
        return f"{self.path}/{self._resolve(version).folder}"

    def snapshot(self, version: int | str = LATEST) -> Snapshot:
        """Return the table as of a version (latest by default), with the resolved version."""
        if self._version_zero is not None and (
            not self.exists() if version == LATEST else int(version) == 0
        ):
            return Snapshot(self._version_zero, 0)
        commit = self._resolve(version)
        return Snapshot(self._rows_at(commit), commit.version)

    def _rows_at(self, commit: _Commit) -> DataFrame:
        return self._load(commit)

    def read(self, version: int | str = LATEST) -> DataFrame:
        """Read the table as of a version (latest by default)."""
        return self.snapshot(version).rows

    def read_before(self, version: int) -> DataFrame | None:
        """Read the table as it was before a version, so a retried step ignores its own output."""
        return next(map(self._rows_at, self._finished(version - 1)), self._version_zero)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write rows as the given or next version and return them read back from storage.

        Retrying a write with the same version is idempotent.
        """
        version = self._next_version() if version is None else version
        return self._load(self._save(rows, version, partition_by))

    def write_once(
        self,
        build: Callable[[], DataFrame],
        overwrite: bool = False,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stored table, building it first if it is missing or ``overwrite`` is set."""
        if not overwrite and self.exists():
            log.info("%s already exists and is kept", self.path)
            return self.read()
        return self.write(build(), partition_by=partition_by)


class _IncrementalTable(VersionedTable):
    """A merge-on-read table that periodically compacts its recent commits.

    Compaction skips the first commit and any that spans far more versions than the rest. Its cost
    therefore scales with recent changes, and each row is rewritten a logarithmic number of times.
    """

    # Once a read needs more commits than this, the next write triggers a compaction first.
    MAX_PARTS = 32

    # Cached commits of the last written version, so streaming jobs can skip folder listings.
    _last_parts: Sequence[_Commit] = ()

    def _parts(self, max_version: float) -> list[_Commit]:
        """List the commits that make up the table as of a version, oldest first."""
        if self._last_parts and self._last_parts[-1].version == max_version:
            return list(self._last_parts)
        return list(self._finished(max_version, skip_covered=True))[::-1]

    def _combine(self, commits: Sequence[_Commit], base: DataFrame | None) -> DataFrame:
        raise NotImplementedError

    def _rows_at(self, commit: _Commit) -> DataFrame:
        return self.read_before(commit.version + 1)

    def read_before(self, version: int) -> DataFrame | None:
        commits = self._parts(version - 1)
        base = self._version_zero if not commits or commits[0].first > 0 else None
        return self._combine(commits, base) if commits else base

    def _merge_recent(self, commits: list[_Commit]) -> list[_Commit]:
        start = len(commits) - 2
        last_version = commits[-1].version
        while start > 1 and last_version - commits[start - 1].first < 3 * (
            last_version - commits[start].first + 1
        ):
            start -= 1
        rows = self._combine(commits[start:], None)
        return [
            *commits[:start],
            self._save(rows, last_version, suffix=f"-from{commits[start].first}"),
        ]

    def _extend(self, rows: DataFrame, version: int | None, suffix: str) -> DataFrame:
        version = self._next_version() if version is None else version
        commits = self._parts(version - 1)
        if len(commits) > self.MAX_PARTS:
            commits = self._merge_recent(commits)
        if commits and set(rows.columns) != set(self._schema(commits[-1]).names):
            raise ValueError(f"{self.path} has other columns than {rows.columns}")
        self._last_parts = [*commits, self._save(rows, version, suffix=suffix)]
        return self._load(self._last_parts[-1])


class AppendTable(_IncrementalTable):
    """An append-only table, such as a streaming sink with one version per micro-batch."""

    _WRITES_ARE_WHOLE = False

    def _combine(self, commits: Sequence[_Commit], base: DataFrame | None) -> DataFrame:
        return (
            self._load(*commits)
            if base is None
            else base.unionByName(self._load(*commits))
        )

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows as the given or next version and return them read back from storage."""
        if partition_by:
            raise ValueError("Appended rows cannot be partitioned")
        return self._extend(rows, version, "")

    def added(self, version: int) -> DataFrame:
        """Read only the rows appended in the given version."""
        candidates = (
            commit
            for commit in self._started()
            if commit.first == commit.version == version
        )
        return self._load(
            next(filter(self._is_finished, candidates), None) or self._resolve(version)
        )


class UpsertTable(_IncrementalTable):
    """A keyed table whose versions may contain only the keys that changed.

    Reads take all rows of a key from the latest version containing that key, so the cost of an
    upsert scales with the changed data rather than the table size. ``row_id`` lists the columns
    that uniquely identify a row when a key has several.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        row_id: Sequence[str] = (),
        version_zero: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, path, version_zero=version_zero)
        self.keys = list(keys)
        self._row_id = list(row_id or keys)

    def _load_upserts(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read several upsert commits in a single scan, tagging each row with its ``_version``."""
        version = F.regexp_extract(
            "_metadata.file_path", f".*/{_VERSION_FOLDER_PATTERN.pattern}/", 1
        )
        return self._load(*commits, _version=version.cast("bigint"))

    def _combine(
        self,
        commits: Sequence[_Commit],
        base: DataFrame | None,
        key_filter: Column | str = "true",
    ) -> DataFrame:
        if base is None:
            base = self._load(commits[0])
            commits = commits[1:]
        base = base.filter(key_filter)
        if not commits:
            return base
        # Aggregate only the upserted keys, since the base is usually far larger.
        upserts = self._load_upserts(commits).filter(key_filter)
        latest_versions = upserts.groupBy(*self.keys).agg(
            F.max("_version").alias("_newest")
        )
        rows = base.unionByName(upserts, allowMissingColumns=True)
        rows = adaptive_join(
            rows, latest_versions, self.keys, "left", spread_by=self._row_id
        )
        return rows.filter("_version <=> _newest").select(*base.columns)

    def read_keys(self, condition: Column) -> DataFrame:
        """Read the current rows for keys matching ``condition``, pushing the filter down."""
        if not (commits := self._parts(math.inf)):
            return self.read().filter(condition)
        return self._combine(
            commits, self._version_zero if commits[0].first else None, condition
        )

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        self._last_parts = ()
        return super().write(rows, version, partition_by)

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or replace the keys in ``rows`` and return those rows read back from storage."""
        return self._extend(rows, version, "-upsert")

    def compact(self, version: int | str = LATEST) -> None:
        """Rewrite a version as a full snapshot, which is worthwhile once most keys have changed."""
        self.write(*self.snapshot(version))
