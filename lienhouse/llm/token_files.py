"""Store token ids in seekable Zstandard files with random access to individual documents.

Files follow the Zstandard Seekable Format, so `zstd -d` decompresses one to a flat array of ids:

    one frame per document      its token ids, little-endian, two or four bytes each
    a skippable frame           the token id width (1 byte) and each document's id (8 bytes)
    the seek table              per frame: compressed size, raw size and low 32 bits of its XXH64
    the seek table footer       number of frames, checksum flag, magic number
"""

import json
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from lienhouse.errors import DataQualityError
from lienhouse.llm.ordering import (
    compute_range_bounds,
    range_partition_id,
    range_partition_and_sort,
)
from lienhouse.llm.shard_files import (
    Folder,
    PendingFile,
    manifest_to_df,
    read_manifest_files,
    require_unpublished_folder,
    write_and_publish,
)
from lienhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    rows_to_batches,
    iter_rows,
    map_batches,
)
from lienhouse.llm.text_encoders import ID_TYPE, TextEncoder, pack_ids
from lienhouse.operators.joins import lookup_join

DOCUMENT_DDL = "doc_id bigint, start bigint, ids binary"
_DOCUMENT_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)

# The magic numbers and the checksum flag of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_BYTES_PER_DOCUMENT = 32


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int | None = None,
    file_bytes: int = 256 * 1024 * 1024,
) -> list[dict]:
    """Tokenize `(doc_id, text)` rows, write them in `doc_id` order and return the manifest.

    If given, `end_id` is appended to each document. Files roll over at the next `doc_id` after
    reaching `file_bytes`, or at the end of a range partition. The output is deterministic.

    Null texts are treated as empty. Rows that share an id are all written, ordered by text. Rows
    with a null id are dropped and other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    folder = require_unpublished_folder(spark, path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    width = 2 if max(*tokenizer.get_vocab().values(), end_id or 0) < 2**16 else 4
    encoder = spark.sparkContext.broadcast(TextEncoder.of(tokenizer.to_str()))
    eos = pack_ids([] if end_id is None else [end_id])

    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    bounds = compute_range_bounds(
        texts.selectExpr("doc_id", f"length(text) + {_BYTES_PER_DOCUMENT}")
    )
    # Texts are smaller than their token ids, so sort first and tokenize in the write task.
    return write_and_publish(
        range_partition_and_sort(texts, bounds, ["doc_id", "text"]),
        folder,
        lambda rows: _write_files(
            _tokenize_rows(rows, encoder.value, eos), folder, width, file_bytes
        ),
    )


def read_token_files(
    spark: SparkSession, path: str, filter_df: DataFrame | None = None
) -> DataFrame:
    """Read `(doc_id, start, ids)` from `path`, optionally only for each `doc_id` in `filter_df`.

    `start` is the document's global token offset. Only the frames of requested documents are read;
    unknown and null ids match nothing, and repeated ids are deduplicated. A checksum mismatch fails
    the read.
    """
    folder = Folder(spark, path)
    entries = folder.manifest()
    starts = accumulate((entry["tokens"] for entry in entries), initial=0)
    entries = [
        entry | {"start": start} for entry, start in zip(entries, starts, strict=False)
    ]
    if filter_df is None or not entries:
        return read_manifest_files(
            spark, entries, partial(_read_file, folder), DOCUMENT_DDL
        )

    def read_partition(batches: Batches) -> Batches:
        for entry, rows in groupby(iter_rows(batches), itemgetter("entry")):
            yield from _read_file(
                folder, json.loads(entry), (row["doc_id"] for row in rows)
            )

    file_index = range_partition_id(
        "doc_id", [entry["first_id"] for entry in entries[1:]]
    )
    requests = (
        filter_df.select("doc_id").dropna().distinct().withColumn("file", file_index)
    )
    requests = lookup_join(
        requests, manifest_to_df(spark, entries), ["file"], salt_by=["doc_id"]
    )
    return map_batches(requests.orderBy("doc_id"), read_partition, DOCUMENT_DDL)


class TokenFile:
    """Reader for an open token file. Only the seek table and document ids are loaded eagerly."""

    def __init__(self, file: BinaryIO, name: str = "The token file"):
        self._file, self._name = file, name
        file_size = file.seek(0, 2)
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(file_size - _FOOTER.size, _FOOTER.size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not num_frames:
            raise self._damage("it does not end in a seek table")
        table_start = file_size - _FOOTER.size - num_frames * _SEEK_TABLE_ENTRY.size
        table = np.frombuffer(
            self._read(table_start, num_frames * _SEEK_TABLE_ENTRY.size), "<u4"
        )
        self._stored, raw_sizes, self._checksums = table.reshape(-1, 3).T.astype(
            np.int64
        )
        self._offsets = np.cumsum(self._stored) - self._stored
        if self._stored.sum() + _SKIPPABLE_HEADER.size != table_start:
            raise self._damage("its frames do not add up to its size")

        self.index = self._frame(num_frames - 1)
        width = self.index[_SKIPPABLE_HEADER.size]
        self._id_type = np.dtype(f"<u{width}")
        self.doc_ids = np.frombuffer(self.index[_SKIPPABLE_HEADER.size + 1 :], "<i8")
        self.starts = (np.cumsum(raw_sizes) - raw_sizes) // width

    def frames_of(self, doc_id: int) -> range:
        """Return the frame indices of the documents with this id."""
        return range(
            self.doc_ids.searchsorted(doc_id),
            self.doc_ids.searchsorted(doc_id, "right"),
        )

    def ids(self, frame: int) -> np.ndarray:
        """Decompress a frame, verify its checksum and return its token ids."""
        try:
            content = zstandard.decompress(self._frame(frame))
        except zstandard.ZstdError as error:
            raise self._damage(f"frame {frame} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame]:
            raise self._damage(f"frame {frame} does not match its checksum")
        return np.frombuffer(content, self._id_type)

    def _frame(self, frame: int) -> bytes:
        return self._read(int(self._offsets[frame]), int(self._stored[frame]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise self._damage("it is too short")
        self._file.seek(offset)
        return self._file.read(size)

    def _damage(self, reason: str) -> DataQualityError:
        return DataQualityError(f"{self._name} is damaged: {reason}")


class _TokenFileWriter:
    def __init__(self, folder: Folder, partition_id: int, file_index: int, width: int):
        self.file = PendingFile(folder)
        self.doc_ids = array("q")
        self._part = partition_id
        self._serial = file_index
        self._width = width
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._entries = bytearray()
        self._tokens = 0

    def add(self, doc_id: int, token_ids: bytes) -> None:
        content = np.frombuffer(token_ids, ID_TYPE).astype(f"<u{self._width}").tobytes()
        self._add_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self._tokens += len(content) // self._width

    def commit(self) -> dict:
        doc_ids = np.asarray(self.doc_ids, "<i8").tobytes()
        index = _build_skippable_frame(_INDEX_MAGIC, bytes([self._width]) + doc_ids)
        self._add_frame(index, b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self.file.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )
        return self.file.commit_shard(self._part, self._serial, ".tokens.zst") | {
            "documents": len(self.doc_ids),
            "tokens": self._tokens,
            "first_id": self.doc_ids[0],
            "last_id": self.doc_ids[-1],
            "index_checksum": _checksum(index),
        }

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self.file.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


def _tokenize_rows(
    rows: Iterator[dict], encoder: TextEncoder, eos: bytes
) -> Iterator[tuple[dict, bytes]]:
    while True:
        batch, batch_bytes = [], 0
        while batch_bytes < SLICE_BYTES and (row := next(rows, None)):
            batch.append(row)
            batch_bytes += len(row["text"]) + _BYTES_PER_DOCUMENT
        if not batch:
            return
        encoded = encoder.encode([row["text"] for row in batch])
        yield from zip(batch, (token_ids + eos for token_ids in encoded), strict=True)


def _write_files(
    documents: Iterator[tuple[dict, bytes]], folder: Folder, width: int, file_bytes: int
) -> Iterator[dict]:
    writer, file_index = None, 0
    for row, token_ids in documents:
        if (
            writer
            and writer.file.size >= file_bytes
            and row["doc_id"] != writer.doc_ids[-1]
        ):
            yield writer.commit()
            writer, file_index = None, file_index + 1
        writer = writer or _TokenFileWriter(folder, row["part"], file_index, width)
        writer.add(row["doc_id"], token_ids)
    if writer:
        yield writer.commit()


def _read_file(
    folder: Folder, entry: dict, doc_ids: Iterable[int] | None = None
) -> Batches:
    with folder.open(entry["name"]) as stream:
        file = TokenFile(stream, entry["name"])
        if (
            _checksum(file.index) != entry["index_checksum"]
            or file.starts[-1] != entry["tokens"]
        ):
            raise DataQualityError(
                f"{entry['name']} is damaged: it does not match the manifest"
            )

        def read_document(frame: int) -> tuple[int, tuple]:
            token_ids = file.ids(frame).astype(ID_TYPE).tobytes()
            return len(token_ids), (
                file.doc_ids[frame],
                entry["start"] + file.starts[frame],
                token_ids,
            )

        if doc_ids is None:
            frames = range(len(file.doc_ids))
        else:
            frames = (frame for doc_id in doc_ids for frame in file.frames_of(doc_id))
        yield from rows_to_batches(map(read_document, frames), _DOCUMENT_ARROW_SCHEMA)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
