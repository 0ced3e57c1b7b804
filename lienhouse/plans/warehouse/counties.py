"""The county reference table: official names and centre points of the covered states' counties."""

import logging
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lienhouse.functions.cells import number
from lienhouse.functions.sql import alias_exprs, in_list
from lienhouse.sources import extracts, files
from lienhouse.sources.columns import require_columns
from lienhouse.sources.releases import Release

logger = logging.getLogger(__name__)

COUNTY_REFERENCE = "county_reference"
COUNTY_SOURCE = "county_reference_source"

# The census gazetteer year and its expected county count for each covered state.
VINTAGE = 2025
COUNTY_COUNTS = {"CA": 58, "FL": 67, "IL": 102, "NY": 62, "TX": 254}

_GAZETTEER_COLUMNS = {
    "geoid": "GEOID",
    "usps": "USPS",
    "county_name": "NAME",
    "intptlat": "INTPTLAT",
    "intptlong": "INTPTLONG",
}


class CountyBuildResult(NamedTuple):
    """County rows and their validation errors. `problems` is empty if the rows were published."""

    rows: DataFrame
    problems: list[str]


def build_from_file(spark: SparkSession, source: str, target: str) -> CountyBuildResult:
    """Build the county table from a pipe-delimited gazetteer file and publish it if valid."""
    header = [name.strip() for name in extracts.read_header(spark, source, "|")]
    require_columns(source, header, _GAZETTEER_COLUMNS.values())
    raw_rows = extracts.read_text_columns(spark, [source], header, sep="|")
    return build_county_reference(
        raw_rows.selectExpr(*alias_exprs(_GAZETTEER_COLUMNS)), target
    )


def build_county_reference(
    gazetteer: DataFrame,
    target: str,
    expected_counts: Mapping[str, int] = COUNTY_COUNTS,
) -> CountyBuildResult:
    """Publish the county table and its source files' SHA-256 checksums if validation passes."""
    spark = gazetteer.sparkSession
    counties = parse_gazetteer(gazetteer).filter(in_list("state_code", expected_counts))
    if errors := _validate_counties(counties, expected_counts):
        logger.warning("The county table is not replaced: %s", "; ".join(errors))
        return CountyBuildResult(counties, errors)
    source_paths = [files.escape_glob(unquote(uri)) for uri in gazetteer.inputFiles()]
    source_files = spark.read.format("binaryFile").load(source_paths)
    release = Release.draft(spark, target)
    release.write(
        COUNTY_SOURCE, source_files.selectExpr("path", "sha2(content, 256) AS sha256")
    )
    written = release.write(COUNTY_REFERENCE, counties)
    release.publish()
    return CountyBuildResult(written, [])


def parse_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Map gazetteer rows to the county schema. Codes stay strings to preserve leading zeros."""
    return gazetteer.selectExpr(
        "geoid AS county_fips",
        "usps AS state_code",
        "county_name",
        f"{number('intptlat')} AS internal_latitude",
        f"{number('intptlong')} AS internal_longitude",
        f"{VINTAGE} AS source_vintage",
    )


def get_county_names(counties: DataFrame) -> DataFrame:
    """Deduplicate a county table to one `listed_name` per state and county."""
    by_county = counties.groupBy("state_code", expr("county_fips AS county_code"))
    return by_county.agg(
        expr("min(county_name) AS listed_name"), expr("true AS is_listed")
    )


def _validate_counties(
    counties: DataFrame, expected_counts: Mapping[str, int]
) -> list[str]:
    is_incomplete = (
        "county_name IS NULL OR internal_latitude IS NULL OR internal_longitude IS NULL"
    )
    check_exprs = {
        "codes are not five digits": r"count_if((county_fips RLIKE r'\A[0-9]{5}\z') IS NOT TRUE)",
        "codes are repeats": "count(county_fips) - count(DISTINCT county_fips)",
        "counties lack a name or a coordinate": f"count_if({is_incomplete})",
    }
    state_count_exprs = {
        state: f"count_if(state_code = '{state}')" for state in expected_counts
    }
    (counts,) = counties.selectExpr(
        *alias_exprs({**state_count_exprs, **check_exprs})
    ).collect()
    return [
        *(
            f"{s} has {counts[s]} counties, not {n}"
            for s, n in expected_counts.items()
            if counts[s] != n
        ),
        *(f"{counts[check]} {check}" for check in check_exprs if counts[check]),
    ]
