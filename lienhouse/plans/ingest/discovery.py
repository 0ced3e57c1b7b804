"""Parse and validate the names and headers of delivered files before reading any rows."""

from pyspark.sql import DataFrame

from lienhouse.domain import DEFAULT_COVERAGE, Coverage
from lienhouse.functions.cells import strip
from lienhouse.functions.sql import literals, in_list
from lienhouse.schema import STAGED_FIELDS

# Supported file naming conventions. In a per-state name, only the state code may be uppercase.
_PER_STATE_FILE_PATTERN = r"r'\Ahmda_[0-9]{4}_[A-Za-z]{2}\.csv\z'"
_MULTI_STATE_FILE_PATTERN = r"r'(?i)\Ahmda_[0-9]{4}_multi_state\.csv\z'"

IS_RECOGNISED = "file_kind <> 'ignored'"


def parse_file_names(
    files: DataFrame, coverage: Coverage = DEFAULT_COVERAGE
) -> DataFrame:
    """Add `file_kind` and, for recognised names, `file_year`, `file_state` and `in_scope`."""
    file_kind_expr = f"""CASE
        WHEN file_name RLIKE {_MULTI_STATE_FILE_PATTERN} THEN 'multi_state'
        WHEN file_name RLIKE {_PER_STATE_FILE_PATTERN} THEN 'state'
        ELSE 'ignored'
    END"""
    state_in_scope = f"coalesce({in_list('file_state', coverage.states)}, true)"
    return files.selectExpr("*", f"{file_kind_expr} AS file_kind").selectExpr(
        "*",
        f"try_cast(IF({IS_RECOGNISED}, substr(file_name, 6, 4), NULL) AS INT) AS file_year",
        "IF(file_kind = 'state', upper(substr(file_name, 11, 2)), NULL) AS file_state",
        f"{in_list('file_year', coverage.years)} AND {state_in_scope} AS in_scope",
    )


def discover_files(
    files: DataFrame, coverage: Coverage = DEFAULT_COVERAGE
) -> DataFrame:
    """Parse file names and use them to determine whether each folder can be ingested.

    A folder is `unsupported` if a recognised name is outside the covered years or states, so no
    extract is silently skipped. It is `ambiguous` if a year has both per-state and multi-state
    files, since those records would be double-counted.
    """
    parsed_files = parse_file_names(files, coverage).selectExpr(
        "*",
        "min(file_kind) OVER (PARTITION BY folder, file_year) <> file_kind AS year_is_doubled",
    )
    folder_status_expr = f"""CASE
        WHEN bool_or(NOT in_scope) OVER (PARTITION BY folder) THEN 'unsupported'
        WHEN NOT bool_or({IS_RECOGNISED}) OVER (PARTITION BY folder) THEN 'empty'
        WHEN bool_or(year_is_doubled) OVER (PARTITION BY folder) THEN 'ambiguous'
        ELSE 'ok'
    END"""
    return parsed_files.selectExpr(
        "file_id",
        "folder",
        "file_name",
        "file_kind",
        "file_year",
        "file_state",
        "in_scope",
        f"{folder_status_expr} AS folder_verdict",
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's `header_line` against the required staging columns.

    `legacy_header` is the header normalized with the legacy ingest's column naming rules.
    """
    normalized_name = f"translate(lower({strip('name')}), '- ', '__')"
    legacy_name = (
        r"btrim(regexp_replace(lower(name), r'[\p{IsWhite_Space}_-]+', '_'), '_')"
    )
    required_columns = f"array({literals(STAGED_FIELDS)})"
    duplicate_columns = (
        "filter(names, (name, place) -> array_position(names, name) <= place)"
    )
    first_header = (
        "first(header_line) OVER (PARTITION BY folder ORDER BY file_name, file_id)"
    )

    def format_column_list(names: str) -> str:
        return f"array_join(sort_array(array_distinct({names})), ',')"

    headers = files.selectExpr(
        "file_id",
        f"header_line <=> {first_header} AS same_as_first",
        "IF(header_line <> '', split(header_line, ','), array()) AS written",
    ).selectExpr("*", f"transform(written, name -> {normalized_name}) AS names")
    return headers.selectExpr(
        "file_id",
        "size(names) AS column_count",
        f"{format_column_list(f'array_except({required_columns}, names)')} AS missing_columns",
        f"{format_column_list(duplicate_columns)} AS duplicate_columns",
        f"{format_column_list(f'array_except(names, {required_columns})')} AS extra_columns",
        "missing_columns = '' AND size(array_distinct(names)) = size(names) AS loadable",
        "same_as_first",
        f"array_join(transform(written, name -> {legacy_name}), ',') AS legacy_header",
    )
