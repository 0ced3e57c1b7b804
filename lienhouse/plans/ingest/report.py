"""Reconciliation counts and the text validation report for an ingest run."""

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from lienhouse.functions.cells import normalize_code
from lienhouse.functions.sql import array, decode, literal
from lienhouse.plans.ingest.rules import RULES

COUNT_COLUMNS = ("total_rows", "valid_rows", "rejected_rows", *RULES)

# Layout of the validation report. Other tools parse it line by line.
_TOTALS_TEMPLATE = """\
HMDA ETL Validation Report
Total rows processed: {total_rows}
Valid rows: {valid_rows}
Rejected rows: {rejected_rows}
Reconciliation difference: {total_rows - valid_rows - rejected_rows}
Failed activity_year (missing): {missing_activity_year}
Failed lei (missing): {missing_lei}
Failed loan_amount (invalid): {invalid_loan_amount}
Failed action_taken (invalid): {invalid_action_taken}"""
_HEADINGS = {
    "file": "\nCounts by source file:",
    "year": "\nCounts by year:",
    "state": "\nCounts by state:",
}
_LINE_TEMPLATE = (
    "  {item}: total={total_rows}, valid={valid_rows}, rejected={rejected_rows}"
)


def count_rows_by_group(rows: DataFrame) -> DataFrame:
    """Count written rows by file, year, state and rejection reason, in a `tally` column."""
    keys = ["file_id", "activity_year", "state_code", "rejection_reason"]
    return rows.groupBy(*keys).agg(F.expr("count(*) AS tally"))


def summarize_row_counts(
    rows: DataFrame, loaded_files: DataFrame, count_expr: str = "count(*)"
) -> DataFrame:
    """Count each run's written rows in total and by file, year and state.

    Year and state are verified only for recognised file names, so other files are excluded from
    those breakdowns. `count_expr` is the SQL aggregate that counts a group, which allows `rows`
    to be the pre-aggregated output of `count_rows_by_group`.
    """
    state_expr = (
        "state_code" if "state_code" in rows.columns else "string(NULL) AS state_code"
    )
    sections_expr = f"""stack(4,
        'all', 'all',
        'file', file_name,
        'year', string(file_year),
        'state', IF(file_year IS NULL, NULL, {normalize_code("state_code")})
    ) AS (section, item)"""
    conditions = {
        "total_rows": "true",
        "valid_rows": "rejection_reason IS NULL",
        "rejected_rows": "rejection_reason IS NOT NULL",
        **{
            rule: f"array_contains(split(rejection_reason, ';'), '{rule}')"
            for rule in RULES
        },
    }
    return (
        rows.groupBy("file_id", F.expr(state_expr), "rejection_reason")
        .agg(F.expr(f"{count_expr} AS tally"))
        .join(loaded_files, "file_id")
        .selectExpr("run_id", "folder", "rejection_reason", "tally", sections_expr)
        .filter("item IS NOT NULL")
        .groupBy("run_id", "folder", "section", "item")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, tally, 0L)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def report_lines(counts: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Build each run's report as one `(run_id, lines)` row, so writes preserve the line order."""
    totals = (
        loaded_files.select("run_id")
        .unionByName(counts.filter("section = 'all'"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS))
    )
    section_headers = array(
        [_template_to_sql(_TOTALS_TEMPLATE), *map(literal, _HEADINGS.values())]
    )
    section_order = decode(
        "section", {section: index for index, section in enumerate(_HEADINGS, 1)}
    )
    detail_lines = counts.filter("section <> 'all'").selectExpr(
        "run_id", section_order, _template_to_sql(_LINE_TEMPLATE), "item"
    )
    return (
        totals.selectExpr(
            "run_id", f"posexplode({section_headers}) AS (place, line)", "NULL AS item"
        )
        .union(detail_lines)
        .groupBy("run_id")
        .agg(F.expr("sort_array(collect_list(struct(place, item, line))) AS in_order"))
        .select("run_id", array_join("in_order.line", "\n").alias("lines"))
    )


def render_report(lines: DataFrame) -> str:
    """Collect the `report_lines` output of a single run into a string."""
    return "".join(f"{row.lines}\n" for row in lines.collect())


def _template_to_sql(template: str) -> str:
    """Return SQL that renders `template`, replacing each `{expression}` with its value."""
    segments = Formatter().parse(template)
    concat_args = (f"{literal(text)}, {expr or 'NULL'}" for text, expr, *_ in segments)
    return f"concat_ws('', {', '.join(concat_args)})"
