"""Legacy ingest job: cast, validate, add code descriptions and write the rows in a single pass.

A release contains `rows/verdict=clean`, `rows/verdict=rejected` and `summary.txt`. Read it with
`read_valid_records` and `rejected_rows` from the current ingest job.
"""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.functions.sql import alias_exprs
from lienhouse.operators.parallel import spread
from lienhouse.plans.ingest.rules import verdict_columns
from lienhouse.plans.legacy import rules
from lienhouse.plans.legacy.columns import legacy_column_name, cast_field
from lienhouse.plans.legacy.decode import add_code_descriptions, read_code_lists
from lienhouse.schema import LINEAGE_COLUMNS, get_record_fields
from lienhouse.sources.extracts import read_extract, refusing_ragged_lines
from lienhouse.sources.releases import Release

SUMMARY_FILE = "summary.txt"


@refusing_ragged_lines()
def ingest_legacy_file(
    spark: SparkSession,
    path: str,
    code_list_folder: str,
    output: str,
    multiline: bool = False,
) -> Release:
    """Run the legacy ingest on one CSV extract, using the code lists in `code_list_folder`."""
    rows = read_extract(
        spark, path, rename=legacy_column_name, multiline=multiline
    ).rows
    return ingest_legacy_rows(rows, read_code_lists(spark, code_list_folder), output)


def ingest_legacy_rows(
    rows: DataFrame, code_lookups: DataFrame, output: str
) -> Release:
    """Run the legacy ingest on raw rows and publish the result."""
    fields = get_record_fields(rows.columns)
    validated_rows = spread(rows, "row_id").selectExpr(
        *LINEAGE_COLUMNS,
        *alias_exprs({field: cast_field(field) for field in fields}),
        *alias_exprs(verdict_columns(rules.rejection_reason(fields))),
    )
    enriched_rows = add_code_descriptions(validated_rows, code_lookups, "row_id")
    release = Release.draft(rows.sparkSession, output)
    written_rows = release.write("rows", enriched_rows, partition_by=["verdict"])
    release.write_text(SUMMARY_FILE, _format_summary(written_rows))
    release.publish()
    return release


def _format_summary(written_rows: DataFrame) -> str:
    rule_stats = rules.rule_statistics(written_rows, rules.recorded_failures())
    stats_by_rule = {row.rule_name: row for row in rule_stats.collect()}
    total = stats_by_rule["any"].total_rows
    rejected = stats_by_rule["any"].failed_rows
    lines = [
        f"Total rows read: {total}",
        f"Valid rows: {total - rejected}",
        f"Rejected rows: {rejected}",
        *(
            f"Failed {name}: {stats_by_rule[name].failed_rows}"
            for name in rules.RULE_NAMES
        ),
    ]
    return "\n".join(lines) + "\n"
