"""Web archives (WARC 1.1): a deterministic sharded writer, and a reader that verifies digests.

Each record is a separate gzip member, as archive tools expect. Headers are derived from the page
and file boundaries depend only on the data, so the output is byte-identical on any cluster.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, nvl2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lienhouse.errors import DataQualityError
from lienhouse.llm.ordering import compute_range_bounds, range_partition_and_sort
from lienhouse.llm.shard_files import (
    Folder,
    PendingFile,
    read_manifest_files,
    require_unpublished_folder,
    write_and_publish,
)
from lienhouse.llm.tasks import rows_to_batches
from lienhouse.operators.joins import lookup_join
from lienhouse.session import checkpoint

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

RECORD_DDL = (
    "file string, record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to_record string, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_BYTES = 500
# Characters allowed in a URI besides letters, digits and `_.-~`.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    file_bytes: int = 1_000_000_000,
    revisit_bytes: int = 1000,
    captured_at: datetime = EPOCH,
) -> list[dict]:
    """Write one record per `(page_id, url, html)` row, ordered by ID, and return the manifest.

    A file is closed after the record that brings its compressed size to `file_bytes`, or at the
    end of its ID range. Payloads of at least `revisit_bytes` are deduplicated: the page with the
    largest ID is written as a response and the others as revisit records that refer to it.

    Null HTML becomes an empty payload. A null or empty URL becomes `urn:page:<id>`, and characters
    not allowed in a URI are percent-encoded. Rows with the same ID each get a record and are never
    revisits of each other. Rows with a null ID are dropped, and extra columns are ignored. Empty
    input produces an empty manifest.
    """
    folder = require_unpublished_folder(pages.sparkSession, path)
    pages = (
        pages.where("page_id IS NOT NULL")
        .selectExpr("page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload")
        .withColumn("content", expr("unhex(sha2(payload, 256))"))
    )
    metadata = checkpoint(pages.withColumn("bytes", length("payload")).drop("payload"))
    bounds = compute_range_bounds(
        metadata.selectExpr("page_id", f"bytes + {_HEADER_BYTES}")
    )
    # Revisit references have a null `is_page`, URL and payload, so each sorts just before its
    # page. Unlike a join, this shuffles the payloads only once.
    rows = pages.withColumn("is_page", lit(True)).unionByName(
        _find_revisit_references(metadata.where(f"bytes >= {revisit_bytes}")),
        allowMissingColumns=True,
    )
    sorted_rows = range_partition_and_sort(
        rows, bounds, ["page_id", "content", "is_page", "url"]
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, folder=folder, file_bytes=file_bytes, date=date
    )
    return write_and_publish(sorted_rows, folder, write_partition)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives published at `path` into a DataFrame with the `RECORD_DDL` schema.

    `payload` is the HTTP body, and is empty for a revisit. The read fails on a digest or length
    mismatch, or if a file's page count differs from the manifest.
    """
    folder = Folder(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_DDL))
    return read_manifest_files(
        spark,
        folder.manifest(),
        lambda entry: rows_to_batches(_read(folder, entry), schema),
        RECORD_DDL,
    )


def resolve_revisits(records: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Fill each revisit's `inherited_cols` from its response and add that page ID as `refers_to`.

    The records are checkpointed, so reduce their payloads to what is needed first.
    """
    records = checkpoint(records)
    referenced_ids = records.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses = records.join(referenced_ids, "record_id", "left_semi").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *(col(name).alias(f"_response_{name}") for name in inherited_cols),
    )
    joined = lookup_join(
        records, checkpoint(responses), ["refers_to_record"], salt_by=["record_id"]
    )
    resolved = {
        name: nvl2("refers_to_record", f"_response_{name}", name)
        for name in inherited_cols
    }
    return joined.withColumns(resolved).select(*records.columns, "refers_to")


def _find_revisit_references(metadata: DataFrame) -> DataFrame:
    """Return each duplicate page's ID and content hash, with the ID and URL of its original."""
    originals = checkpoint(
        metadata.groupBy("content")
        .agg(
            expr("max(struct(page_id, url)) AS last"), expr("min(page_id) AS first_id")
        )
        .where("first_id < last.page_id")
        .selectExpr(
            "content", "last.page_id AS original_id", "last.url AS original_url"
        )
    )
    return (
        lookup_join(metadata, originals, ["content"], salt_by=["page_id"], how="inner")
        .where("page_id < original_id")
        .select("page_id", "content", "original_id", "original_url")
    )


def _write_files(
    rows: Iterator[dict], folder: Folder, file_bytes: int, date: str
) -> Iterator[dict]:
    members = _iter_page_members(rows, date)
    for file_index, (first, first_member) in enumerate(members):
        file, page_count = PendingFile(folder), 0
        file.write(_build_warcinfo_member(first["page_id"], file_index, date))
        for last, member in chain([(first, first_member)], members):
            file.write(member)
            page_count += 1
            if file.size >= file_bytes:
                break
        stats = {
            "pages": page_count,
            "first_id": first["page_id"],
            "last_id": last["page_id"],
        }
        yield file.commit_shard(first["part"], file_index, ".warc.gz") | stats


def _iter_page_members(rows: Iterator[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    for _, group in groupby(rows, itemgetter("page_id", "content")):
        revisit_ref, occurrences = None, count()
        for row in group:
            if row["is_page"]:
                yield row, _build_page_member(row, next(occurrences), revisit_ref, date)
            else:
                revisit_ref = row


def _build_page_member(
    page: dict, occurrence: int, revisit_ref: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if revisit_ref else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["content"].hex(), occurrence
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["page_id"], page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit_ref is None:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            revisit_ref["original_id"], revisit_ref["content"].hex(), 0
        ),
        "WARC-Refers-To-Target-URI": _target(
            revisit_ref["original_id"], revisit_ref["original_url"]
        ),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def _build_warcinfo_member(first_id: int, file_index: int, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(first_id, "file", file_index),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: lienhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    return gzip.compress(
        _format_header("WARC/1.1", fields | block_fields) + block + _BLANK_LINE,
        6,
        mtime=0,
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(page_id: int, content_key: str, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{content_key}:{occurrence}').urn}>"


def _target(page_id: int, url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read(folder: Folder, entry: dict) -> Iterator[tuple[int, tuple]]:
    name, page_count = entry["name"], 0
    try:
        with folder.open(name) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            for fields, block in _records(stream):
                page_count += "warc-page-id" in fields
                yield len(block), (name, *_columns(fields, block))
    except (gzip.BadGzipFile, zlib.error, EOFError, KeyError, ValueError) as error:
        raise DataQualityError(f"{name} is damaged: {error!r}") from error
    if page_count != entry["pages"]:
        raise DataQualityError(
            f"{name} is damaged: it holds {page_count} pages of {entry['pages']}"
        )


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields = {}
        while line := stream.readline().strip():
            name, value = line.decode().split(":", 1)
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(
                f"the block of {fields['warc-record-id']} does not match its header"
            )
        yield fields, block


def _columns(fields: dict[str, str], block: bytes) -> tuple:
    is_page = "warc-page-id" in fields
    digest = fields.get("warc-payload-digest")
    payload = block.partition(_BLANK_LINE)[2] if is_page else block
    if fields["warc-type"] == "response" and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return (
        fields["warc-record-id"],
        fields["warc-type"],
        int(fields["warc-page-id"]) if is_page else None,
        fields.get("warc-target-uri"),
        fields["warc-date"],
        fields.get("warc-refers-to"),
        digest,
        payload,
    )
