"""Legacy column name normalization and type inference, based on column names only."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions.cells import number, strip, unless_missing, whole_number
from lienhouse.functions.sql import literals, quoted
from lienhouse.operators.unpivot import complete_field_statistics, value_counts
from lienhouse.schema import DENIAL_REASON_FIELDS, get_record_fields

# Coded fields that are parsed as integers.
INTEGER_FIELDS = (
    "activity_year",
    "action_taken",
    "purchaser_type",
    "preapproval",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "hoepa_status",
    "construction_method",
    "occupancy_type",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
    "applicant_sex",
    "co_applicant_sex",
    "submission_of_application",
    "initially_payable_to_institution",
    *DENIAL_REASON_FIELDS,
)

# Columns with matching names are parsed as numbers. Some text fields match too, such as age bands.
_NUMERIC_NAME_PATTERN = re.compile(
    "^income$|_(amount|value|ratio|rate|percent|income|score|age|year|limit|fee|cost|points"
    "|payment|penalty|period|units|population)"
)


def legacy_column_name(name: str) -> str:
    """Normalize a column name to lowercase words separated by single underscores."""
    return re.sub(r"[\s_-]+", "_", name.lower()).strip("_")


def column_type(field: str) -> str:
    """Infer a field's type from its name: `integer`, `numeric` or `string`."""
    if field in INTEGER_FIELDS:
        return "integer"
    return "numeric" if _NUMERIC_NAME_PATTERN.search(field) else "string"


def cast_field(field: str) -> str:
    """Return SQL that casts a raw field. For strings, only `NA` becomes null; blanks are `''`."""
    column = quoted(field)
    match column_type(field):
        case "integer":
            return whole_number(column)
        case "numeric":
            return number(column)
    return unless_missing(f"coalesce({strip(column)}, '')", ["NA"])


def profile_cast_losses(rows: DataFrame) -> DataFrame:
    """Count blanks, failed casts and successful casts per field, with the numeric min and max."""
    fields = get_record_fields(rows.columns)
    type_expr = f"array({literals(map(column_type, fields))})[field_no]"
    cast_expr = f"""CASE {type_expr}
        WHEN 'integer' THEN double({whole_number("value")})
        WHEN 'numeric' THEN {number("value")}
    END"""
    parsed_values = value_counts(rows, fields).selectExpr(
        "*",
        f"{cast_expr} AS reading",
        f"coalesce({strip('value')}, '') IN ('', 'NA') AS is_blank",
        f"NOT is_blank AND ({type_expr} = 'string' OR reading IS NOT NULL) AS is_kept",
    )
    field_stats = parsed_values.groupBy("field_no").agg(
        expr("sum(IF(is_blank, cells, 0L)) AS blank_cells"),
        expr("sum(IF(is_blank OR is_kept, 0L, cells)) AS lost_cells"),
        expr("sum(IF(is_kept, cells, 0L)) AS kept_cells"),
        expr("min(reading) AS min_value"),
        expr("max(reading) AS max_value"),
    )
    count_columns = ["blank_cells", "lost_cells", "kept_cells"]
    return complete_field_statistics(field_stats, fields, count_columns).selectExpr(
        "column_name",
        f"{type_expr} AS column_type",
        *count_columns,
        "min_value",
        "max_value",
    )
