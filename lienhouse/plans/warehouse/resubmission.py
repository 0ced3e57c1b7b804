"""Apply resubmissions by overwriting year and state partitions (slices) of the records table.

A release contains only the partitions written by its run. The current table consists of the
latest version of each partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienhouse.domain import DEFAULT_COVERAGE, Coverage
from lienhouse.operators.joins import filter_by_ids, lookup_join
from lienhouse.operators.numbering import number_by_id
from lienhouse.operators.parallel import idle_cores
from lienhouse.plans.ingest.agreement import state_matches_file, year_matches_file
from lienhouse.plans.ingest.discovery import parse_file_names
from lienhouse.plans.ingest.job import list_recognised_extracts
from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.schema import RECORD_FIELDS
from lienhouse.session import store
from lienhouse.sources.extracts import Delivery, read_extracts, refusing_ragged_lines
from lienhouse.sources.releases import Release
from lienhouse.sources.slices import RECORDS, SLICE_PARTITION_EXPRS, read_latest_slices

QUARANTINE = "quarantine"


def store_records(records: DataFrame, target: str) -> Release:
    """Publish `records`, creating or replacing every partition they belong to."""
    release = Release.draft(records.sparkSession, target)
    if cores := idle_cores(records):
        # Range partitioning limits the file count and splits large slices evenly across tasks.
        records = records.repartitionByRange(
            cores, *map(F.expr, SLICE_PARTITION_EXPRS.values()), "record_id"
        )
    _write_slices(release, records)
    release.publish()
    return release


@refusing_ragged_lines()
def merge_folder(
    spark: SparkSession,
    raw_folder: str,
    target: str,
    coverage: Coverage = DEFAULT_COVERAGE,
) -> DataFrame:
    """Run `merge_resubmission` on the recognised CSV extracts in `raw_folder`."""
    entries = list_recognised_extracts(spark, raw_folder, coverage)
    return merge_resubmission(
        read_extracts(spark, entries, fields=RECORD_FIELDS), target
    )


def merge_resubmission(delivery: Delivery, target: str) -> DataFrame:
    """Overwrite each partition that has valid rows in the delivery's per-state files.

    Rows that fail an ingest rule or conflict with their file name are quarantined. New record ids
    continue from the maximum id in the unchanged partitions, so the merge is idempotent.
    Returns one row per year and state, with a `replaced` flag and row counts before and after.
    """
    spark = delivery.rows.sparkSession
    release = Release.draft(spark, target)
    existing = read_latest_slices(release)
    validated = store(_validate_delivery_rows(delivery), "resubmitted")
    release.write(QUARANTINE, validated.filter("rejection_reason IS NOT NULL"))

    accepted = validated.filter("rejection_reason IS NULL")
    # At most one row per file in the delivery.
    replaced_partitions = accepted.selectExpr(
        "activity_year", "file_state AS state_code"
    ).distinct()
    partitions = existing.groupBy("activity_year", "state_code").agg(
        F.expr("max(record_id) AS last_id")
    )
    unchanged_partitions = partitions.join(
        replaced_partitions, ["activity_year", "state_code"], "left_anti"
    )
    max_id = unchanged_partitions.selectExpr("coalesce(max(last_id), 0)").collect()[0][
        0
    ]
    incoming = number_by_id(accepted, accepted.select("row_id"), "row_no").selectExpr(
        f"{max_id}L + row_no AS record_id",
        "arrived_at AS received_at",
        *(
            "file_state AS state_code" if f == "state_code" else f
            for f in RECORD_FIELDS
        ),
    )
    written = _write_slices(release, incoming)
    release.publish()
    return _summarize_slices(existing, written)


def _validate_delivery_rows(delivery: Delivery) -> DataFrame:
    state_files = parse_file_names(delivery.files).filter("file_kind = 'state'")
    rows = lookup_join(
        filter_by_ids(delivery.rows, state_files.select("file_id"), "row_id"),
        state_files.select("file_id", "file_year", "file_state", "arrived_at"),
        ["file_id"],
        salt_by=["row_id"],
        how="inner",
    )
    mismatch_rules = {
        "year_contradicts_file": f"NOT ({year_matches_file('activity_year')})",
        "state_contradicts_file": f"NOT {state_matches_file('state_code')}",
    }
    return validate_rows(rows, RECORD_FIELDS, mismatch_rules).drop("verdict")


def _write_slices(release: Release, records: DataFrame) -> DataFrame:
    with_partition_columns = records.withColumns(
        {name: F.expr(expr) for name, expr in SLICE_PARTITION_EXPRS.items()}
    )
    return release.write(
        RECORDS, with_partition_columns, partition_by=list(SLICE_PARTITION_EXPRS)
    )


def _summarize_slices(existing: DataFrame, written: DataFrame) -> DataFrame:
    columns = ["activity_year", "state_code", "loan_amount"]
    existing_rows = existing.selectExpr(*columns, "false AS is_new")
    combined = existing_rows.union(written.selectExpr(*columns, "true"))

    def post_merge_expr(aggregate: str) -> str:
        return f"IF(bool_or(is_new), {aggregate} FILTER (WHERE is_new), {aggregate})"

    return combined.groupBy("activity_year", "state_code").agg(
        F.expr("bool_or(is_new) AS replaced"),
        F.expr("count_if(NOT is_new) AS rows_before"),
        F.expr(f"{post_merge_expr('count(*)')} AS rows_after"),
        F.expr(f"{post_merge_expr('sum(loan_amount)')} AS total_loan_amount"),
    )
