"""Test that WARC archives are well-formed, deterministic, published atomically and lossless."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lienhouse.errors import InvalidInputError
from lienhouse.llm import ordering, shard_files
from lienhouse.llm.warc import read_warc, resolve_revisits, write_warc
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import prose, with_columns
from tests.support import collect_tuples

PAGES = [(i, f"http://site.example/{i}", prose(i % 50, 200)) for i in range(120)]


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def published(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.iterdir() if file.is_file()}


def test_edge_case_pages_and_revisit_records_round_trip(spark, tmp_path, as_if_large):
    at_limit = "é" * 500
    below_limit = "x" * 999
    large_html = prose(1, 400_000)
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        *((i, "http://copy.example/", at_limit) for i in range(20, 50)),
        (49, "http://twin.example/", at_limit),
        (20, "http://copy.example/", at_limit),
        (-1, None, None),
        (2, "", ""),
        (3, "http://a.example/ä b\r\nWARC-Type: revisit", fake_boundary),
        (4, "http://a.example/", below_limit),
        (5, "http://a.example/", below_limit),
        (6, "http://a.example/", large_html),
    ]
    pages_df = with_columns(
        pages(spark, [*rows, (None, "", "no id")]), ["payload", "part", "content"]
    )
    folder = str(tmp_path / "with space")
    write_warc(pages_df, folder)
    records_df = resolve_revisits(
        read_warc(spark, folder).filter("page_id IS NOT NULL"), ["payload"]
    )

    assert collect_tuples(
        records_df, "page_id", "payload", "record_type", "refers_to"
    ) == sorted(
        (
            i,
            (html or "").encode(),
            *(("revisit", 49) if 20 <= i < 49 else ("response", None)),
        )
        for i, _, html in rows
    )
    assert len(set(collect_tuples(records_df, "record_id"))) == len(rows)
    assert collect_tuples(records_df.filter("page_id < 4"), "url") == [
        ("http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit",),
        ("urn:page:-1",),
        ("urn:page:2",),
    ]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "RANGE_UNIT_BYTES", 20_000)
    manifest = write_warc(
        pages(spark, PAGES).coalesce(1), str(tmp_path / "a"), file_bytes=8000
    )
    write_warc(
        pages(spark, PAGES[::-1]).repartition(7), str(tmp_path / "b"), file_bytes=8000
    )
    files = published(tmp_path / "a")
    assert files == published(tmp_path / "b")

    ids = [
        i for entry in manifest for i in range(entry["first_id"], entry["last_id"] + 1)
    ]
    assert ids == list(range(120))
    assert 1 < len({entry["name"][:11] for entry in manifest}) < len(manifest)
    for entry in manifest:
        content = files[entry["name"]]
        assert entry["bytes"] == len(content) < 9500
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        decompressed = gzip.decompress(content)
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == entry["pages"]


def test_interrupted_write_publishes_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped before the manifest")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(shard_files.PendingFile, "commit", fail_commit)
        write_warc(pages(spark, PAGES), str(tmp_path))
    written_files = published(tmp_path)
    with pytest.raises(InvalidInputError, match="Nothing has been published"):
        read_warc(spark, str(tmp_path))

    manifest = write_warc(pages(spark, PAGES), str(tmp_path))
    assert {entry["name"] for entry in manifest} == set(written_files)
    with pytest.raises(InvalidInputError, match="already"):
        write_warc(pages(spark, PAGES), str(tmp_path))


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    (entry,) = write_warc(
        pages(spark, [(1, "http://a.example/", "original")]), str(tmp_path)
    )
    file = tmp_path / entry["name"]
    # Simulate payload corruption.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"orig", b"ORIG"))
    )
    with pytest.raises(PythonException, match="does not match"):
        read_warc(spark, str(tmp_path)).count()
