"""Ingest jobs and checks that run on the landing tables `extract_files` and `extract_rows`."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.plans.ingest import agreement, discovery, job
from lienhouse.plans.ingest.report import COUNT_COLUMNS
from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.session import scratch_folder
from lienhouse.sources.extracts import read_landed_delivery
from lienhouse.sources.tables import read_table


def extract_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each landing folder as a run and return reconciliation counts for accepted runs.

    `job.ingest_folder` runs the same job on a folder of CSV files.
    """
    delivery = read_landed_delivery(spark, sf_dir)
    output = scratch_folder(spark, "ingest")
    release = job.ingest_runs(delivery, job.audit_folders(delivery), output)
    # A row with a missing year causes its whole folder to be rejected, so that count is always 0.
    return release.read("counts").drop("run_id", "missing_activity_year")


def single_file_ingest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each file as a run and return its status, with row counts if it was loaded.

    `job.ingest_file` runs the same job on one CSV file.
    """
    delivery = read_landed_delivery(spark, sf_dir)
    release = job.ingest_runs(
        delivery, job.audit_files(delivery), scratch_folder(spark, "ingest")
    )
    totals = release.read("counts").filter("section = 'all'")
    count_exprs = (
        f"IF(status = 'loaded', coalesce({name}, 0L), NULL) AS {name}"
        for name in COUNT_COLUMNS
    )
    files = release.read("files").join(totals, "run_id", "left")
    return files.selectExpr("file_id", "status", *count_exprs)


def extract_row_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed key fields of each raw row and its rejection reason, if any."""
    fields = ["activity_year", "lei", "action_taken", "loan_amount", "income"]
    rows = read_table(spark, sf_dir, "extract_rows").select("row_id", *fields)
    return validate_rows(rows, fields).drop("verdict")


def extract_file_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the year and state from each file name and check whether its folder can be ingested."""
    return discovery.discover_files(read_table(spark, sf_dir, "extract_files"))


def extract_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, duplicate and extra columns in each file's header."""
    return discovery.check_headers(read_table(spark, sf_dir, "extract_files"))


def extract_file_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each extract's rows against its file name's year and states, with sample mismatches."""
    return agreement.check_file_consistency_with_samples(
        read_landed_delivery(spark, sf_dir)
    )


def extract_delivery_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the folder ingest, reporting whether each file would be loaded and, if not, why."""
    audit = job.audit_folders(read_landed_delivery(spark, sf_dir))
    return audit.select("file_id", "folder", "file_name", "status")
