"""Write shard files in parallel on executors and publish them atomically with a manifest.

A task writes each file to a unique temporary path and renames it on completion. The final name ends
in a content digest, so retried and speculative tasks are idempotent. The manifest is committed last
in the same way, and readers open only the files it lists. An interrupted run therefore publishes
nothing and can be restarted in the same folder.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lienhouse.errors import InvalidInputError
from lienhouse.llm.tasks import Batches, iter_rows, map_batches
from lienhouse.sources import files
from lienhouse.sources.tables import create_small_dataframe

MANIFEST = "manifest.json"
_PENDING_DIR = "_pending"


class Folder:
    """A folder accessible from Python on every node: a shared mount, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = files.qualify_path(spark, path).replace("s3a://", "s3://", 1)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the folder for random-access reads."""
        file_system, root = self.connect()
        return file_system.open_input_file(f"{root}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether a file with this name exists in the folder."""
        file_system, root = self.connect()
        return file_system.get_file_info(f"{root}/{name}").is_file

    def manifest(self) -> list[dict]:
        """Return the manifest entries of the published files, in row order."""
        if not self.holds(MANIFEST):
            raise InvalidInputError(f"Nothing has been published in {self.uri}")
        with self.open(MANIFEST) as manifest:
            return json.loads(manifest.read())

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and the folder's path within it."""
        return fs.FileSystem.from_uri(self.uri)


class PendingFile:
    """A file written to a temporary path until it is committed."""

    def __init__(self, folder: Folder):
        self.size = 0
        self._digest = hashlib.sha256()
        self._file_system, self._root = folder.connect()
        self._file_system.create_dir(f"{self._root}/{_PENDING_DIR}")
        self._path = f"{self._root}/{_PENDING_DIR}/{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._path, None, buffer_size=1 << 20
        )

    def write(self, data: bytes) -> None:
        """Append `data`."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit_shard(self, partition_id: int, file_index: int, suffix: str) -> dict:
        """Commit the file, named by partition, index and digest, and return its manifest entry."""
        digest = self._digest.hexdigest()
        name = f"part-{partition_id:06d}-{file_index:05d}-{digest[:16]}{suffix}"
        self.commit(name)
        return {"name": name, "bytes": self.size, "sha256": digest}

    def commit(self, name: str) -> bool:
        """Rename the file to `name`; if the target exists, discard this file and return False."""
        self._stream.close()
        target = f"{self._root}/{name}"
        if self._file_system.get_file_info(target).is_file:
            self._file_system.delete_file(self._path)
            return False
        self._file_system.move(self._path, target)
        return True


def require_unpublished_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder at `path`, raising an error if it already contains a manifest."""
    folder = Folder(spark, path)
    if folder.holds(MANIFEST):
        raise InvalidInputError(f"{folder.uri} holds published files already")
    return folder


def write_and_publish(
    df: DataFrame,
    folder: Folder,
    write_files: Callable[[Iterator[dict]], Iterable[dict]],
) -> list[dict]:
    """Write each partition with `write_files` and publish the entries it returns as a manifest."""

    def write_partition(batches: Batches) -> Batches:
        for entry in write_files(iter_rows(batches)):
            yield pa.record_batch({"entry": [json.dumps(entry)]})

    entry_rows = map_batches(df, write_partition, "entry string").collect()
    entries = sorted(
        (json.loads(row.entry) for row in entry_rows), key=lambda entry: entry["name"]
    )
    manifest = PendingFile(folder)
    manifest.write(json.dumps(entries, indent=1).encode())
    if not manifest.commit(MANIFEST):
        raise InvalidInputError(
            f"Another run has published to {folder.uri} in the meantime"
        )
    return entries


def manifest_to_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Convert a manifest to a DataFrame of `file` index and JSON-encoded `entry`."""
    return create_small_dataframe(
        spark, [*enumerate(map(json.dumps, entries))], "file int, entry string"
    )


def read_manifest_files(
    spark: SparkSession,
    entries: list[dict],
    read_file: Callable[[dict], Batches],
    schema: str,
) -> DataFrame:
    """Read every file in a manifest with `read_file`, using one task per file."""

    def read_partition(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            yield from read_file(json.loads(row["entry"]))

    partitioned = manifest_to_df(spark, entries).repartitionById(
        max(len(entries), 1), "file"
    )
    return map_batches(partitioned, read_partition, schema)
