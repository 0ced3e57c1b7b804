"""Profiling and data dictionary jobs. Reports are rendered from a few summary rows per column."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lienhouse.plans.profiling import columns, keys
from lienhouse.sources.extracts import read_extract, refusing_ragged_lines
from lienhouse.sources.releases import Release

PROFILE_REPORT_FILE = "data_profile.md"
DICTIONARY_FILE = "data_dictionary.md"
MAX_RANKED_FIELDS = 20


@refusing_ragged_lines()
def profile_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Profile a CSV extract, test its candidate keys and count the values of its coded fields."""
    rows = read_extract(spark, path).rows
    coded_fields = [
        field for field in columns.MAIN_CODED_FIELDS if field in rows.columns
    ]
    return publish_profile(
        rows,
        output,
        candidate_keys=keys.key_uniqueness(rows, keys.candidate_keys(rows.columns)),
        frequent_values=columns.frequent_values(rows, coded_fields),
    )


def publish_profile(
    rows: DataFrame, output: str, **extra_tables: DataFrame
) -> DataFrame:
    """Publish a column profile and a report of the data's shape and missing/distinct rankings."""
    release = Release.draft(rows.sparkSession, output)
    profile = release.write("column_profile", columns.column_profile(rows))
    fields = profile.collect()

    def get_top_fields(rank_column: str) -> list:
        return sorted(fields, key=lambda field: field[rank_column])[:MAX_RANKED_FIELDS]

    missing = (
        (field.column_name, field.missing_count, f"{field.missing_pct or 0:.2f}")
        for field in get_top_fields("missing_rank")
    )
    distinct = (
        (field.column_name, field.distinct_count)
        for field in get_top_fields("distinct_rank")
    )
    sections = [
        f"# Data profile\n\n{fields[0].total_rows} rows, {len(fields)} columns\n",
        "## Most missing values\n",
        _markdown_table(["Column", "Missing", "Percent"], missing),
        "## Most distinct values\n",
        _markdown_table(["Column", "Distinct values"], distinct),
    ]
    release.write_text(PROFILE_REPORT_FILE, "\n".join(sections))
    for name, table in extra_tables.items():
        release.write(name, table)
    release.publish()
    return profile


@refusing_ragged_lines()
def document_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Publish the data dictionary of a CSV extract."""
    return publish_dictionary(read_extract(spark, path).rows, output)


def publish_dictionary(rows: DataFrame, output: str) -> DataFrame:
    """Publish the data dictionary of raw rows as a table, and as Markdown in column order."""
    release = Release.draft(rows.sparkSession, output)
    dictionary = release.write("data_dictionary", columns.data_dictionary(rows))
    entries = (
        (field.column_name, field.inferred_type, field.guessed_type, field.description)
        for field in sorted(dictionary.collect(), key=lambda field: field.column_no)
    )
    header = ["Column", "Type of the values", "Type by the name", "Description"]
    release.write_text(DICTIONARY_FILE, _markdown_table(header, entries))
    release.publish()
    return dictionary


def _markdown_table(header: Sequence[str], data_rows: Iterable[Sequence]) -> str:
    rows = [header, ["---"] * len(header), *data_rows]
    escaped = ([str(cell).replace("|", "\\|") for cell in row] for row in rows)
    return "".join(f"| {' | '.join(cells)} |\n" for cells in escaped)
