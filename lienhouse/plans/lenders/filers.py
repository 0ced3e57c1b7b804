"""Parse saved JSON responses from the reporting institutions API into institution records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lienhouse.functions.cells import normalize_code, normal_name

logger = logging.getLogger(__name__)

# Bodies are parsed into strings one nesting level at a time. Unlike Spark's VARIANT type, this
# accepts duplicate keys regardless of session config. It loses type information, so every JSON
# string is first prefixed with an underscore to distinguish it from other values.
_PREFIXED_BODY_SQL = r"""regexp_replace(body, r'"((?:[^"\\]++|\\.)*+)"', '"_$1"')"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `*.json` file in a folder as a response, taking its year from the file name."""
    year = "regexp_substr(_metadata.file_name, '(?<![0-9])[0-9]{4}(?![0-9])')"
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").selectExpr(
        "_metadata.file_name AS response_id",
        f"int({year}) AS requested_year",
        "value AS body",
    )


def parse_institution_records(responses: DataFrame) -> DataFrame:
    """Return one row per object in each response's `institutions` array, resolving key aliases.

    `lei` is empty if the object has no identifier, and `source_year` is null if its year is not an
    integer. `item_no` is the 1-based position among all array items. Duplicate keys resolve to
    their last value.
    """

    def coalesce_keys(*keys: str) -> str:
        values = (f"nullif({_get_json_value('item', key)}, '_')" for key in keys)
        return f"coalesce({', '.join(values)})"

    def extract_text(*keys: str) -> str:
        return f"regexp_replace({coalesce_keys(*keys)}, '^_', '')"

    year = r"""CASE
        WHEN year IS NULL THEN requested_year
        WHEN year RLIKE r'\A[-_]?[0-9]+\z' THEN try_cast(replace(year, '_') AS INT)
    END"""
    return (
        _with_items(responses)
        .selectExpr(
            "response_id", "requested_year", "posexplode_outer(items) AS (place, item)"
        )
        .filter("startswith(item, '{')")
        .withColumn("item", expr(_parse_json_object("item")))
        .selectExpr("*", f"{coalesce_keys('period', 'year')} AS year")
        .selectExpr(
            "response_id",
            "place + 1 AS item_no",
            f"coalesce({normalize_code(extract_text('lei', 'LEI', 'institutionId'))}, '') AS lei",
            f"{normal_name(extract_text('name', 'institutionName'))} AS lender_name",
            f"{year} AS source_year",
        )
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with no parsable institutions array, with the reason in `problem`."""
    problem = """CASE
        WHEN body IS NULL THEN 'no body'
        WHEN is_valid IS NOT TRUE THEN 'not valid JSON'
        WHEN items IS NULL THEN 'no institutions list'
    END"""
    # Filter with `explode` to avoid predicate pushdown, which would repeat the JSON parsing.
    return _with_items(responses).selectExpr(
        "response_id",
        "requested_year",
        f"explode(array_compact(array({problem}))) AS problem",
    )


def log_unusable_responses(unusable: DataFrame) -> None:
    """Log one warning per problem type in the output of `unusable_responses`."""
    problems = unusable.groupBy("problem").agg(F.count("*"), F.min("response_id"))
    for problem, count, example in sorted(problems.collect()):
        logger.warning(
            "Responses skipped (%s): %d, such as %s", problem, count, example
        )


def _with_items(responses: DataFrame) -> DataFrame:
    """Add an `is_valid` flag for the JSON body and `items`, its institutions array as strings."""
    # Spark ignores trailing content after the first JSON value. To validate the whole body, wrap
    # it in an array with its checksum and check that the checksum parses as the second element.
    wrapped_body = _parse_json_array(
        f"concat('[', {_PREFIXED_BODY_SQL}, ',', crc32(body), ']')"
    )
    return (
        responses.selectExpr("*", f"{wrapped_body} AS enclosed")
        .selectExpr("*", "get(enclosed, 1) = string(crc32(body)) AS is_valid")
        .selectExpr(
            "*", f"{_parse_json_object('IF(is_valid, get(enclosed, 0), NULL)')} AS root"
        )
        .selectExpr(
            "*",
            f"{_parse_json_array(_get_json_value('root', 'institutions'))} AS items",
        )
    )


def _parse_json_array(json_expr: str) -> str:
    return f"from_json({json_expr}, 'array<string>', {_STRICT_JSON_OPTIONS})"


def _parse_json_object(json_expr: str) -> str:
    return f"from_json({json_expr}, 'map<string, string>', {_STRICT_JSON_OPTIONS})"


def _get_json_value(map_expr: str, key: str) -> str:
    """Build SQL that returns the last value of a key in a parsed object, or null if absent."""
    reverse_position = f"int(array_position(reverse(map_keys({map_expr})), '_{key}'))"
    return f"get(map_values({map_expr}), size({map_expr}) - {reverse_position})"
