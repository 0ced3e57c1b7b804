"""Tests for building the county table from a gazetteer file. The counties are synthetic."""

import hashlib
from pathlib import Path

import pytest

from lienhouse.domain import STATE_FIPS
from lienhouse.errors import InvalidInputError
from lienhouse.plans.warehouse.counties import (
    COUNTY_COUNTS,
    COUNTY_REFERENCE,
    COUNTY_SOURCE,
    build_from_file,
)
from lienhouse.sources.releases import Release
from tests.support import collect_tuples

HEADER = "USPS|GEOID|NAME|ALAND|INTPTLAT|INTPTLONG   "
LINES = [
    f"{state}|{STATE_FIPS[state]}{number:03d}|D'Éon County|1|30.5|-99.25   "
    for state, count in COUNTY_COUNTS.items()
    for number in range(count)
]


def write_gazetteer(path: Path, lines=LINES, header=HEADER) -> str:
    path.write_text(
        "\n".join([header, *lines, "WA|53001|Far County|1|47|-120"]), "utf-8-sig"
    )
    return str(path)


def test_valid_file_is_published_with_checksum(spark, tmp_path):
    source_path = write_gazetteer(tmp_path / "county list.txt")
    assert build_from_file(spark, source_path, tmp_path / "out").problems == []
    release = Release.open(spark, tmp_path / "out")
    counties = collect_tuples(release.read(COUNTY_REFERENCE))
    assert (len(counties), counties[0]) == (
        543,
        ("06000", "CA", "D'Éon County", 30.5, -99.25, 2025),
    )
    checksum = hashlib.sha256(Path(source_path).read_bytes()).hexdigest()
    assert collect_tuples(release.read(COUNTY_SOURCE), "sha256") == [(checksum,)]


@pytest.mark.parametrize(
    ("last_lines", "problem"),
    [
        ([], "TX has 253 counties, not 254"),
        (["TX|48000|Twin County|1|30|-99"], "1 codes are repeats"),
        (["TX|4899|Short County|1|30|-99"], "1 codes are not five digits"),
        (
            ["TX|48999|Lost County|1|north|-99"],
            "1 counties lack a name or a coordinate",
        ),
    ],
)
def test_invalid_file_is_reported_and_not_published(
    spark, tmp_path, last_lines, problem
):
    source_path = write_gazetteer(tmp_path / "counties.txt", LINES[:-1] + last_lines)
    assert build_from_file(spark, source_path, tmp_path / "out").problems == [problem]
    assert Release.latest(spark, tmp_path / "out") is None


def test_rejects_file_missing_required_column(spark, tmp_path):
    source_path = write_gazetteer(
        tmp_path / "counties.txt", header=HEADER.replace("GEOID", "CODE")
    )
    with pytest.raises(InvalidInputError, match="GEOID"):
        build_from_file(spark, source_path, tmp_path / "out")
