"""Ingest job: audit a delivery, split its rows into clean and rejected, and report the counts.

A run is a folder or a single file, and is accepted or rejected as a whole. A release contains

    files                    each file's `run_id` and `status`
    rows/verdict=clean       valid rows, cast to their target types
    rows/verdict=rejected    invalid rows, with `rejection_reason`
    tallies                  CSV folders only: row counts by file, year, state and rejection reason
    counts                   reconciliation counts, computed from the written rows
    validation_report.txt    the counts as text (under `reports/run_id=<n>` for multiple runs)

Both partitions are written in a single pass over the input, without a shuffle.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lienhouse.domain import DEFAULT_COVERAGE, STATES, YEARS, Coverage
from lienhouse.errors import InvalidInputError
from lienhouse.functions.cells import NULL_MARKERS
from lienhouse.operators.joins import filter_by_ids
from lienhouse.operators.parallel import smaller_file_splits, spread
from lienhouse.plans.ingest.agreement import (
    check_file_consistency,
    check_file_consistency_with_samples,
)
from lienhouse.plans.ingest.discovery import (
    IS_RECOGNISED,
    discover_files,
    parse_file_names,
)
from lienhouse.plans.ingest.report import (
    summarize_row_counts,
    render_report,
    report_lines,
    count_rows_by_group,
)
from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.schema import RECORD_FIELDS, get_record_fields
from lienhouse.sources import extracts, files
from lienhouse.sources.columns import require_columns
from lienhouse.sources.extracts import Delivery
from lienhouse.sources.releases import Release

REPORT_FILE = "validation_report.txt"
ROW_COUNTS_TABLE = "tallies"

_FILE_NAME_ERRORS = {
    "unsupported": "Extracts outside the years {years} and states {states}",
    "empty": "No extract is named hmda_<year>_<state>.csv or hmda_<year>_multi_state.csv",
    "ambiguous": "A year is delivered both by state and as a multi-state file",
}


@extracts.refusing_ragged_lines()
def ingest_folder(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    multiline: bool = False,
    source: str = "",
    *,
    years: Iterable[int] = YEARS,
    states: Iterable[str] = STATES,
) -> Release:
    """Ingest a folder's CSV extracts for the given years and states as one all-or-nothing run."""
    coverage = Coverage.of(years, states)
    entries = list_recognised_extracts(spark, raw_folder, coverage)
    delivery = extracts.read_extracts(
        spark, entries, fields=RECORD_FIELDS, multiline=multiline, coverage=coverage
    )
    if any(state in NULL_MARKERS for state in coverage.states):
        # A state code that matches a null marker is written as null, so audit the raw rows.
        return ingest_run(delivery, audit_folders(delivery), output, source)
    return ingest_run(delivery, audit_folders, output, source)


@extracts.refusing_ragged_lines()
def ingest_file(
    spark: SparkSession,
    path: str,
    output: str,
    multiline: bool = False,
    *,
    years: Iterable[int] = YEARS,
    states: Iterable[str] = STATES,
) -> Release:
    """Ingest one CSV file, plain or compressed, without requiring a fixed schema.

    A recognised file name must match the file's rows and fall within the given years and states.
    """
    coverage = Coverage.of(years, states)
    delivery = extracts.read_extract(
        spark, path, multiline=multiline, coverage=coverage
    )
    parsed_files = parse_file_names(delivery.files)
    if parsed_files.filter(IS_RECOGNISED).isEmpty():
        return ingest_run(
            delivery, _build_audit(parsed_files, "file_id", "'loaded'"), output
        )
    require_columns(path, delivery.rows.columns, ["activity_year", "state_code"])
    return ingest_run(delivery, audit_files(delivery), output)


def list_recognised_extracts(
    spark: SparkSession, raw_folder: str, coverage: Coverage = DEFAULT_COVERAGE
) -> list[files.FileEntry]:
    """List a folder's extracts without opening them, raising if the file names fail validation."""
    entries = files.list_files(spark, raw_folder)
    listing = extracts.list_extracts(spark, entries)
    recognised_files = discover_files(listing, coverage).filter(IS_RECOGNISED).collect()
    folder_status = recognised_files[0].folder_verdict if recognised_files else "empty"
    if folder_status != "ok":
        files_to_report = [
            row for row in recognised_files if not row.in_scope
        ] or recognised_files
        names = sorted(row.file_name for row in files_to_report) or raw_folder
        raise InvalidInputError(
            f"{_FILE_NAME_ERRORS[folder_status].format(**coverage._asdict())}: {names}"
        )
    return sorted(entries[row.file_id - 1] for row in recognised_files)


def audit_folders(delivery: Delivery) -> DataFrame:
    """Return each file's status, treating the recognised files of each folder as one run.

    Valid files that share a folder with a `mislabelled` file are marked `held_back`.
    """
    parsed_files = discover_files(delivery.files, delivery.coverage)
    checked_files = parsed_files.join(
        check_file_consistency(delivery), "file_id", "left"
    )
    status = f"""CASE
        WHEN NOT {IS_RECOGNISED} THEN 'ignored'
        WHEN folder_verdict <> 'ok' THEN folder_verdict
        WHEN NOT agrees THEN 'mislabelled'
        WHEN NOT bool_and(agrees) OVER (PARTITION BY folder) THEN 'held_back'
        ELSE 'loaded'
    END"""
    return _build_audit(
        checked_files, "min(file_id) OVER (PARTITION BY folder)", status
    )


def audit_files(delivery: Delivery) -> DataFrame:
    """Return each file's status, with one run per file. Unrecognised names skip the checks."""
    parsed_files = parse_file_names(delivery.files, delivery.coverage)
    checked_files = parsed_files.join(
        check_file_consistency(delivery), "file_id", "left"
    )
    status = """CASE
        WHEN NOT in_scope THEN 'unsupported'
        WHEN NOT agrees THEN 'mislabelled'
        ELSE 'loaded'
    END"""
    return _build_audit(checked_files, "file_id", status)


def ingest_run(
    delivery: Delivery,
    audit: DataFrame | Callable[[Delivery], DataFrame],
    output: str,
    source: str = "",
) -> Release:
    """Publish a single-run delivery, or raise `InvalidInputError` listing its invalid files.

    If the delivery has no files to ignore, `audit` may be a function such as `audit_folders`. Rows
    are then written first and audited from their counts, so accepted files are parsed only once.
    """
    release = Release.draft(delivery.rows.sparkSession, output)
    if isinstance(audit, DataFrame):
        audit = _write_and_check_audit(release, delivery, audit)
        counts = _write_rows(release, delivery, audit)
    else:
        group_counts = release.write(
            ROW_COUNTS_TABLE,
            count_rows_by_group(
                _write_clean_and_rejected_rows(release, delivery, delivery.files)
            ),
        )
        audit_input = group_counts.withColumn(
            "activity_year", group_counts["activity_year"].cast("string")
        )
        audit = _write_and_check_audit(
            release, delivery, audit(delivery._replace(rows=audit_input))
        )
        counts = release.write(
            "counts",
            summarize_row_counts(
                group_counts, _filter_loaded_files(audit), "sum(tally)"
            ),
        )
    release.write_text(
        REPORT_FILE, render_report(report_lines(counts, _filter_loaded_files(audit)))
    )
    release.publish(source)
    return release


def ingest_runs(delivery: Delivery, audit: DataFrame, output: str) -> Release:
    """Publish all accepted runs in one pass, recording only file statuses for rejected runs."""
    release = Release.draft(audit.sparkSession, output)
    audit = release.write("files", audit)
    counts = _write_rows(release, delivery, audit)
    lines = report_lines(counts, _filter_loaded_files(audit))
    lines.write.partitionBy("run_id").text(release.path("reports"))
    release.publish()
    return release


def read_valid_records(release: Release) -> DataFrame:
    """Read the valid rows of an ingest release, renaming `row_id` to `record_id`."""
    rows = release.read("rows").filter("verdict = 'clean'")
    return rows.drop("verdict", "rejection_reason").withColumnRenamed(
        "row_id", "record_id"
    )


def rejected_rows(release: Release) -> DataFrame:
    """Read the rejected rows of an ingest release, with their `rejection_reason`."""
    return release.read("rows").filter("verdict = 'rejected'").drop("verdict")


def _build_audit(parsed_files: DataFrame, run_id: str, status: str) -> DataFrame:
    return parsed_files.selectExpr(
        "file_id",
        "folder",
        "file_name",
        "file_year",
        f"{run_id} AS run_id",
        f"{status} AS status",
    )


def _filter_loaded_files(audit: DataFrame) -> DataFrame:
    return audit.filter("status = 'loaded'")


def _write_and_check_audit(
    release: Release, delivery: Delivery, audit: DataFrame
) -> DataFrame:
    """Write a run's audit; raise unless it has `loaded` files and all others are `ignored`."""
    audit = release.write("files", audit)
    statuses = {row.status for row in audit.select("status").distinct().collect()}
    if statuses - {"ignored"} != {"loaded"}:
        raise InvalidInputError(_build_rejection_message(delivery, audit))
    return audit


def _write_rows(release: Release, delivery: Delivery, audit: DataFrame) -> DataFrame:
    """Write the loaded files' rows and counts, and return the counts (a few rows per file)."""
    written_rows = _write_clean_and_rejected_rows(
        release, delivery, _filter_loaded_files(audit)
    )
    return release.write(
        "counts", summarize_row_counts(written_rows, _filter_loaded_files(audit))
    )


def _write_clean_and_rejected_rows(
    release: Release, delivery: Delivery, selected_files: DataFrame
) -> DataFrame:
    """Cast and validate the rows of `selected_files`, and write them partitioned by `verdict`."""
    rows = filter_by_ids(
        spread(delivery.rows, "row_id"), selected_files.select("file_id"), "row_id"
    )
    validated_rows = validate_rows(rows, get_record_fields(rows.columns))
    with smaller_file_splits(release.spark):
        return release.write("rows", validated_rows, partition_by=["verdict"])


def _build_rejection_message(delivery: Delivery, audit: DataFrame) -> str:
    rejected_files = audit.filter("status NOT IN ('ignored', 'held_back')")
    reasons = []
    for file in rejected_files.join(
        check_file_consistency_with_samples(delivery), "file_id"
    ).collect():
        messages = {
            f"{file.file_name} is {file.status}": True,
            f"{file.bad_year_rows} rows of year [{file.bad_year_samples}]": file.bad_year_rows,
            f"{file.bad_state_rows} rows of state [{file.bad_state_samples}]": file.bad_state_rows,
            f"no rows of {file.missing_states}": file.missing_states,
        }
        reasons.append(
            ", ".join(message for message, applies in messages.items() if applies)
        )
    return "; ".join(sorted(reasons)) or _FILE_NAME_ERRORS["empty"]
