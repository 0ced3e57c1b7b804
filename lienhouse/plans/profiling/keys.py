"""Key uniqueness and duplicate checks. Wide rows are compared by digest to avoid shuffling them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions.records import content_digest
from lienhouse.functions.sql import array, literal, quoted, struct
from lienhouse.schema import NUMERIC_FIELDS, RECORD_FIELDS, get_record_fields

COMPOSITE_KEY = ("activity_year", "lei", "census_tract", "loan_amount", "action_taken")


def candidate_keys(columns: Sequence[str]) -> dict[str, Sequence[str]]:
    """Return the candidate keys to check for raw rows with the given columns."""
    composite = (
        {"composite": COMPOSITE_KEY} if set(COMPOSITE_KEY) <= set(columns) else {}
    )
    return {**composite, "all_fields": get_record_fields(columns)}


def key_uniqueness(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute uniqueness statistics per named set of string columns, treating null as empty."""
    digests = array(
        content_digest(f"coalesce({quoted(column)}, '')" for column in columns)
        for columns in keys.values()
    )
    key_counts = (
        rows.selectExpr(f"posexplode({digests}) AS (key_no, digest)")
        .groupBy("key_no", "digest")
        .agg(expr("count(*) AS holders"))
    )
    key_stats = array(
        struct(
            key_name=literal(name),
            total_rows=f"coalesce(sum(holders) FILTER (WHERE key_no = {key_no}), 0L)",
            distinct_keys=f"count_if(key_no = {key_no})",
            repeated_keys=f"count_if(key_no = {key_no} AND holders > 1)",
            largest_group=f"coalesce(max(holders) FILTER (WHERE key_no = {key_no}), 0L)",
        )
        for key_no, name in enumerate(keys)
    )
    return (
        key_counts.selectExpr(f"{key_stats} AS findings")
        .selectExpr("inline(findings)")
        .selectExpr("*", "distinct_keys = total_rows AS is_unique")
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per group of records that match on all 99 fields, ignoring record IDs."""
    # Adding zero normalizes -0.0 to 0.0, so that these equal values cast to the same string.
    string_exprs = (
        f"string({f} + 0)" if f in NUMERIC_FIELDS else f for f in RECORD_FIELDS
    )
    return (
        records.groupBy(expr(content_digest(string_exprs)), "activity_year", "lei")
        .agg(
            expr("min(record_id) AS first_record_id"),
            expr("max(record_id) AS last_record_id"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
        .select("first_record_id", "last_record_id", "copies", "activity_year", "lei")
    )
