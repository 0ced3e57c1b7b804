"""Entry point that runs the full refresh on the landing tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lienhouse.errors import InvalidInputError, EmptyInputError
from lienhouse.operators.measures import DECISION_COUNTS, summarize
from lienhouse.plans.ingest.job import audit_folders, ingest_run
from lienhouse.plans.refresh.job import refresh_from_ingest
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.session import scratch_folder
from lienhouse.sources.extracts import read_landed_delivery
from lienhouse.sources.tables import read_table, create_small_dataframe

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = {
    "application_year": "bigint",
    "state_code": "string",
    "lei": "string",
    "lender_name": "string",
    **dict.fromkeys(DECISION_COUNTS, "bigint"),
}


def full_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild all tables from the `main` folder and return counts by year, state and lender.

    If the delivery is rejected or has no records to load, no counts are published and the result
    is empty. `job.refresh_all` runs the same job on a folder of CSV files.
    """
    root = scratch_folder(spark, "refresh")
    delivery = read_landed_delivery(spark, sf_dir, "main")
    initial_members = {LENDER: read_table(spark, sf_dir, "lenders")}
    try:
        ingest_release = ingest_run(delivery, audit_folders(delivery), f"{root}/ingest")
    except InvalidInputError as error:
        return _empty_result(spark, error)
    try:
        aggregates = refresh_from_ingest(ingest_release, root, initial_members)
    except EmptyInputError as error:
        return _empty_result(spark, error)
    keys = ["application_year", "state_code", "lei"]
    counts = summarize(aggregates.geography_metrics, keys, DECISION_COUNTS)
    names = aggregates.lender_volume.select("lei", "lender_name").distinct()
    return counts.join(names, "lei", "left").select(*_RESULT_SCHEMA)


def _empty_result(spark: SparkSession, error: InvalidInputError) -> DataFrame:
    logger.warning("Nothing was refreshed: %s", error)
    return create_small_dataframe(
        spark, [], ", ".join(map(" ".join, _RESULT_SCHEMA.items()))
    )
