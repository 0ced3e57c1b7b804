"""Publish job outputs atomically as versioned releases.

Each run writes to a new subdirectory of its output directory. Once everything is written and
validated, it commits by creating an empty marker file named after that subdirectory:

    output/000002-9f3ac1d0/<table>/...
    output/_published/000002-9f3ac1d0

Readers see only committed releases. Creating the marker is the only commit step, so a failed run
leaves the latest release intact, even on object stores without atomic rename. Nothing is ever
overwritten or deleted; retention of old releases is left to their owner.

A release either replaces a table or appends a part that links to the previous part.
`compact_small_parts` keeps that chain short as it grows, and `compact` merges the entire chain.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.session import enable_concurrent_writers
from lienhouse.sources import files

# Number of appended parts in one tier that triggers compaction into the next tier.
PARTS_PER_MERGE = 16

_RELEASE_NAME_PATTERN = re.compile("[0-9]+-[0-9a-f]{8}")
_MARKERS_DIR = "_published"
_APPEND_MARKER = "_appended"
_SCHEMA_FILE = "_schema.json"
_SOURCE_FILE = "_source.txt"


class _TablePart(NamedTuple):
    """One directory of a table. `tier` is its compaction level if appended, otherwise None."""

    path: str
    tier: int | None


@dataclass(frozen=True)
class Release:
    """The outputs of one run. Reads fall back to earlier releases for items it did not write."""

    spark: SparkSession
    folder: str
    name: str
    earlier: tuple[str, ...]

    @classmethod
    def draft(cls, spark: SparkSession, folder: str) -> "Release":
        """Create an empty release that is invisible to readers until published."""
        published_names = _published(spark, folder)
        version = int(published_names[0].split("-")[0]) + 1 if published_names else 1
        return cls(
            spark, str(folder), f"{version:06d}-{uuid.uuid4().hex[:8]}", published_names
        )

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Release | None":
        """Return the latest published release, or None if there is none."""
        names = _published(spark, folder)
        return cls(spark, str(folder), names[0], names[1:]) if names else None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Release":
        """Return the latest published release, raising `InvalidInputError` if there is none."""
        release = cls.latest(spark, folder)
        if release is None:
            raise InvalidInputError(f"Nothing has been published in {folder}")
        return release

    def path(self, item: str) -> str:
        """Return the path of `item` in this release."""
        return f"{self.folder}/{self.name}/{item}"

    def history(self, item: str) -> list[str]:
        """Return candidate paths for `item` in this and all earlier releases, newest first."""
        return [f"{self.folder}/{name}/{item}" for name in (self.name, *self.earlier)]

    def find(self, item: str) -> str | None:
        """Return the path of the latest version of `item`, or None if it does not exist."""
        return next(
            (path for path in self.history(item) if files.exists(self.spark, path)),
            None,
        )

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return it read back from storage.

        The schema is saved in a sidecar file because an empty partitioned table has no data files
        to infer it from.
        """
        path = self.path(table)
        if partition_by:
            enable_concurrent_writers(rows.sparkSession)
        rows.write.parquet(path, partitionBy=list(partition_by))
        files.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", rows.schema.json())
        return self._read(rows.schema, [path])

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append `rows` without rewriting existing parts and return them read back from storage."""
        previous_path = self.find(table)
        written_df = self.write(table, rows, partition_by)
        _link_previous_part(self, table, previous_path, tier=0)
        return written_df

    def write_text(self, item: str, text: str) -> None:
        """Write a small text file, such as a report."""
        files.write_text(self.spark, self.path(item), text)

    def read(self, table: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of `table`, or the given `paths` using its latest schema."""
        latest_path = self._locate(table)
        schema = json.loads(
            files.read_first_line(self.spark, f"{latest_path}/{_SCHEMA_FILE}")
        )
        paths = self.parts(table) if paths is None else paths
        return self._read(StructType.fromJson(schema), paths)

    def parts(self, table: str) -> list[str]:
        """Return the part directories of `table`, newest first, back to its last full write."""
        return [part.path for part in _iter_table_parts(self, table)]

    def publish(self, source: str = "") -> None:
        """Commit the release, failing if another run has published since it was drafted.

        `source` is a single-line input identifier that lets a restarted run detect input it has
        already processed.
        """
        if _published(self.spark, self.folder)[:1] != self.earlier[:1]:
            raise DataQualityError(
                f"Another run has published to {self.folder} in the meantime"
            )
        if source:
            self.write_text(_SOURCE_FILE, source)
        files.write_text(self.spark, f"{self.folder}/{_MARKERS_DIR}/{self.name}", "")

    def source_of(self, table: str) -> str:
        """Return the `source` published with the latest version of `table`, or an empty string."""
        path = self.find(table)
        if path is None:
            return ""
        source_file = path.removesuffix(table) + _SOURCE_FILE
        return (
            files.read_first_line(self.spark, source_file)
            if files.exists(self.spark, source_file)
            else ""
        )

    def _read(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        # Without this option, partition discovery rejects partition directories in multiple parts.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*map(files.escape_glob, paths))

    def _locate(self, table: str) -> str:
        path = self.find(table)
        if path is None:
            raise InvalidInputError(f"{self.folder} holds no table {table}")
        return path


def compact(
    spark: SparkSession, folder: str, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Compact all parts of an appended table and publish a single part that supersedes them."""
    release = Release.draft(spark, folder)
    source = release.source_of(table)
    release.write(table, release.read(table), partition_by)
    release.publish(source)


def compact_small_parts(
    spark: SparkSession, folder: str, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Run tiered compaction, merging and publishing the latest parts whenever they fill a tier.

    When run after every append, both the part count and write amplification grow only
    logarithmically with the number of appends.
    """
    while True:
        release = Release.draft(spark, folder)
        parts_iter = _iter_table_parts(release, table)
        candidates = list(islice(parts_iter, PARTS_PER_MERGE))
        if len(candidates) < PARTS_PER_MERGE or any(
            part.tier != candidates[0].tier for part in candidates
        ):
            return
        tier = candidates[0].tier
        source = release.source_of(table)
        while (previous := next(parts_iter, None)) and previous.tier == tier:
            candidates.append(previous)
        release.write(
            table, release.read(table, [part.path for part in candidates]), partition_by
        )
        _link_previous_part(release, table, previous and previous.path, tier + 1)
        release.publish(source)


def _link_previous_part(
    release: Release, table: str, previous: str | None, tier: int
) -> None:
    """Write the append marker for `table`, with its tier and a relative path to `previous`."""
    marker = {
        "previous": previous and previous.removeprefix(f"{release.folder}/"),
        "tier": tier,
    }
    release.write_text(f"{table}/{_APPEND_MARKER}", json.dumps(marker))


def _iter_table_parts(release: Release, table: str) -> Iterator[_TablePart]:
    path = release.find(table)
    while path and files.exists(release.spark, f"{path}/{_APPEND_MARKER}"):
        marker = json.loads(
            files.read_first_line(release.spark, f"{path}/{_APPEND_MARKER}")
        )
        yield _TablePart(path, marker["tier"])
        path = marker["previous"] and f"{release.folder}/{marker['previous']}"
    if path:
        yield _TablePart(path, None)


def _published(spark: SparkSession, folder: str) -> tuple[str, ...]:
    names = filter(
        _RELEASE_NAME_PATTERN.fullmatch,
        files.list_names(spark, f"{folder}/{_MARKERS_DIR}"),
    )
    return tuple(sorted(names, key=lambda name: (len(name), name), reverse=True))
