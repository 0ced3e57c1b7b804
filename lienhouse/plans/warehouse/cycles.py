"""Incremental star schema loads. Each cycle appends the records received since the previous one.

A cycle atomically publishes one release containing the new watermark and the quarantined records,
staging rows, new dimension members and facts, all tagged with its `batch_id`. Records are selected
by `received_at`, so late-arriving records for earlier years are also loaded.
"""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.types import StructType

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.functions.records import utc_date
from lienhouse.operators.joins import union_all
from lienhouse.operators.parallel import (
    smaller_file_splits,
    map_concurrently,
    run_concurrently,
    spread,
)
from lienhouse.plans.warehouse.checks import NOT_EMPTY_CHECK, require_pass, run_checks
from lienhouse.plans.warehouse.dimensions import (
    CODED_DIMENSIONS,
    DIMENSIONS,
    GEOGRAPHY,
    LENDER,
    LOAN,
    PROFILE,
    Dimension,
    count_codes,
    extend_dimension,
    with_profile_digest,
)
from lienhouse.plans.warehouse.quarantine import (
    HAS_REQUIRED_KEYS,
    QUARANTINE,
    columnar_scans,
    get_records_missing_keys,
)
from lienhouse.plans.warehouse.staging import (
    STAGING,
    conform_to_staging_schema,
    select_staging_columns,
)
from lienhouse.plans.warehouse.star import (
    FACT,
    FACT_PARTITIONS,
    MeasuredTable,
    Star,
    build_facts,
)
from lienhouse.sources.columns import require_columns
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import create_small_dataframe

CYCLES = "load_cycles"

_BATCH_SCHEMA = StructType().add("batch_id", "integer")
_LINEAGE_COLUMNS = ("received_at", "batch_id")
_NEW_MEMBER_METRICS = {
    "new_lenders": LENDER,
    "new_geographies": GEOGRAPHY,
    "new_loans": LOAN,
    "new_profiles": PROFILE,
}


def load_cycle(
    records: DataFrame,
    warehouse: str,
    until: datetime,
    initial: Mapping[Dimension, DataFrame] | None = None,
) -> int | None:
    """Append the records with `received_at` at or after the stored watermark and before `until`.

    Returns the new `batch_id`, or None if the watermark has already reached `until`, for example
    on a rerun. Choose `until` so that all earlier records have already been delivered.
    `initial` provides the seed members for the dimensions of a new warehouse.
    """
    if until.tzinfo is None:
        raise InvalidInputError("The end of a cycle needs a time zone")
    spark = records.sparkSession
    records = conform_to_staging_schema(records)
    require_columns("The input of a cycle", records.columns, ["received_at"])
    release = Release.draft(spark, warehouse)
    last_batch_id, watermark = _get_last_cycle(release)
    if watermark is not None and watermark >= until:
        return None

    batch_id = last_batch_id + 1
    received_at = col("received_at")
    in_window = (
        received_at < until
        if watermark is None
        else (received_at >= watermark) & (received_at < until)
    )
    batch = records.filter(in_window).withColumn("batch_id", lit(batch_id))
    valid_records = spread(batch.filter(HAS_REQUIRED_KEYS), "record_id")
    with_row_ids = valid_records.withColumn("stg_row_id", col("record_id"))
    staging_rows = with_profile_digest(
        select_staging_columns(with_row_ids, carried=_LINEAGE_COLUMNS)
    )
    with smaller_file_splits(spark), columnar_scans(spark):
        staging, quarantined_count, expected_count = run_concurrently(
            spark,
            lambda: release.append(STAGING, staging_rows),
            lambda: release.append(QUARANTINE, get_records_missing_keys(batch)).count(),
            records.filter(in_window | received_at.isNull()).count,
        )
    code_counts = count_codes(staging)

    def load_dimension(dimension: Dimension) -> DataFrame:
        seed_members = (initial or {}).get(dimension)
        source = code_counts if dimension in CODED_DIMENSIONS else staging
        return extend_dimension(release, dimension, source, seed_members, batch_id)

    tables = map_concurrently(spark, load_dimension, DIMENSIONS)
    dimensions = MeasuredTable.for_facts(dict(zip(DIMENSIONS, tables, strict=True)))
    facts = release.append(
        FACT, build_facts(staging, dimensions, _LINEAGE_COLUMNS), FACT_PARTITIONS
    )
    cycle = create_small_dataframe(
        spark, [(batch_id, until)], "batch_id int, loaded_until timestamp"
    )
    checks, _ = run_concurrently(
        spark,
        lambda: run_checks(staging, Star(facts, dimensions)),
        lambda: release.append(CYCLES, cycle),
    )
    require_pass([check for check in checks if check.check_name != NOT_EMPTY_CHECK])
    # Reuse the not-empty check's staging row count; the other checks confirm it equals the fact count.
    (loaded_count,) = (
        check.actual_count for check in checks if check.check_name == NOT_EMPTY_CHECK
    )
    if loaded_count + quarantined_count != expected_count:
        raise DataQualityError(
            f"{expected_count} records are due or undated, but {loaded_count} became facts and {quarantined_count} were "
            "quarantined"
        )
    release.publish(json.dumps({"batch_id": batch_id, "until": until.isoformat()}))
    return batch_id


def describe_cycles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the row counts added by each cycle and running fact totals from the stored tables.

    Records are due in the year after their application year. Facts received after that are late.
    """
    release = Release.open(spark, warehouse)
    is_late = f"application_year < year({utc_date('received_at')}) - 1"
    metric_inputs = [
        release.read(CYCLES).select("batch_id"),
        release.read(QUARANTINE).selectExpr("batch_id", "true AS quarantined_records"),
        release.read(FACT).selectExpr(
            "batch_id", "true AS facts_added", f"{is_late} AS late_facts", "loan_amount"
        ),
        *(
            # A dimension may have no `batch_id` column until a cycle adds members to it.
            release.read(dimension.table).to(_BATCH_SCHEMA).withColumn(name, lit(True))
            for name, dimension in _NEW_MEMBER_METRICS.items()
        ),
    ]
    metrics = ["quarantined_records", "facts_added", "late_facts", *_NEW_MEMBER_METRICS]
    return (
        union_all(*metric_inputs)
        .filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            *(count_if(m).alias(m) for m in metrics), expr("sum(loan_amount) AS amount")
        )
        .selectExpr(
            "* EXCEPT (amount)",
            "sum(facts_added) OVER (ORDER BY batch_id) AS facts_after",
            "sum(amount) OVER (ORDER BY batch_id) AS loan_amount_after",
        )
    )


def _get_last_cycle(release: Release) -> tuple[int, datetime | None]:
    if release.find(FACT) is None:
        return 0, None
    try:
        metadata = json.loads(release.source_of(FACT))
        return metadata["batch_id"], datetime.fromisoformat(metadata["until"])
    except (ValueError, TypeError, KeyError) as error:
        raise InvalidInputError(
            f"{release.folder} was loaded in full, and has no watermark"
        ) from error
