"""Helpers shared by both response exports to build JSON documents and publish them as JSON Lines."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from lienhouse.domain import STATE_FIPS, STATE_NAMES, YEARS
from lienhouse.functions.sql import array, literal, literals, struct
from lienhouse.sources.releases import Release

YEAR_OPTIONS = f"array({literals(YEARS)})"
STATE_OPTIONS = array(
    struct(value=literal(code), label=literal(name), fips=literal(STATE_FIPS[code]))
    for code, name in STATE_NAMES.items()
)

# Maps measure columns to the JSON field names the dashboard frontend expects.
_JSON_NAMES = {
    "total_records": "totalHmdaRecords",
    "application_volume": "applicationVolume",
    "credit_decisions": "creditDecisions",
    "purchased_loans": "purchasedLoans",
    "origination_rate": "originationRate",
    "denial_rate": "denialRate",
}


def json_fields(measures: Sequence[str], template: str = "{}") -> dict[str, str]:
    """Map each measure's JSON field name to a SQL expression formatted from `template`."""
    return {_JSON_NAMES.get(name, name): template.format(name) for name in measures}


def document(fields: Mapping[str, str]) -> str:
    """Build SQL that serializes `fields` to JSON with explicit nulls and UTC timestamps."""
    options = "map('ignoreNullFields', 'false', 'timeZone', 'UTC')"
    return f"to_json({struct(**fields)}, {options}) AS document"


def with_refreshed_at(df: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Set `refreshed_at` on all rows to the aggregate's latest refresh timestamp."""
    return df.withColumn(
        "refreshed_at", aggregate.selectExpr("max(refreshed_at)").scalar()
    )


def response_key(filters: Iterable[str]) -> str:
    """Build SQL for a response's lookup key. Null filters become empty key segments."""
    return f"array_join({array(f'string({value})' for value in filters)}, '/', '')"


def publish_documents(documents: DataFrame, output: str, table_name: str) -> DataFrame:
    """Publish the response table, plus its `document` column as JSON Lines.

    Table files are sorted by `response_key` so that a lookup can skip all but one data page.
    """
    release = Release.draft(documents.sparkSession, output)
    written_df = release.write(
        table_name, documents.sortWithinPartitions("response_key")
    )
    written_df.select("document").write.text(release.path(f"{table_name}.jsonl"))
    release.publish()
    return written_df
