"""Resolve one official name per warehouse lender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import YEARS
from lienhouse.functions.cells import normalize_code
from lienhouse.functions.sql import literals

PREFERRED_YEARS = tuple(sorted(YEARS, reverse=True))


def resolve_lender_names(
    lenders: DataFrame, records: DataFrame, years: Sequence[int] = PREFERRED_YEARS
) -> DataFrame:
    """Return the resolved name and match `status` for each trimmed, upper-cased LEI in `lenders`.

    Uses the first of `years` in which the lender appears in the institution `records`. The status
    is `matched` for one name, `duplicate_name_conflict` for several and `blank_name` for none.
    There is no fallback to other years, as their names may be outdated. `duplicate_rows` counts
    the lender's duplicate records across all years, excluding first occurrences.
    """
    year_rank = f"nullif(array_position(array({literals(years)}), source_year), 0)"
    candidates = (
        records.groupBy("lei", "source_year", "lender_name")
        .agg(expr("greatest(count(source_year) - 1, 0) AS repeats"))
        .selectExpr("*", f"{year_rank} AS preference")
    )
    # Detect conflicts by comparing the min and max name within the preferred year.
    min_name = "min_by(lender_name, (preference, lender_name IS NULL, lender_name))"
    max_name = "max_by(lender_name, (-preference, lender_name))"
    name_stats = candidates.groupBy("lei").agg(
        expr("min_by(source_year, preference) AS source_year"),
        expr(f"{min_name} FILTER (WHERE preference IS NOT NULL) AS lowest"),
        expr(f"{max_name} FILTER (WHERE preference IS NOT NULL) AS highest"),
        expr("sum(repeats) AS repeats"),
    )
    status = """CASE
        WHEN source_year IS NULL THEN 'unmatched'
        WHEN lowest IS NULL THEN 'blank_name'
        WHEN lowest <> highest THEN 'duplicate_name_conflict'
        ELSE 'matched'
    END"""
    identifiers = (
        lenders.selectExpr(f"{normalize_code('lei')} AS lei")
        .filter("lei <> ''")
        .distinct()
    )
    return identifiers.join(name_stats, "lei", "left").selectExpr(
        "lei",
        "IF(lowest = highest, lowest, NULL) AS lender_name",
        "source_year",
        f"{status} AS status",
        "coalesce(repeats, 0L) AS duplicate_rows",
    )


def match_summary(resolved_names: DataFrame) -> DataFrame:
    """Return a single-row summary of lender name match coverage."""
    matched_count = "count_if(status = 'matched')"
    return resolved_names.selectExpr(
        "count(*) AS total_leis",
        f"{matched_count} AS matched_names",
        f"count(*) - {matched_count} AS unmatched_leis",
        "coalesce(sum(duplicate_rows), 0L) AS duplicate_rows",
        "count_if(status = 'blank_name') AS blank_names",
        f"coalesce(try_divide(100 * {matched_count}, count(*)), 0D) AS match_percentage",
    )


def apply_names(lenders: DataFrame, resolved_names: DataFrame) -> DataFrame:
    """Return the lender dimension updated with matched names, joining on the exact `lei`.

    All other members keep their existing name. The `lender_name` column is added if missing.
    """
    matched = resolved_names.filter("status = 'matched'").groupBy("lei")
    new_names = matched.agg(expr("max(lender_name) AS new_name"))
    old_name = "lender_name" if "lender_name" in lenders.columns else "NULL"
    columns = dict.fromkeys([*lenders.columns, "lender_name"])
    return (
        lenders.join(new_names, "lei", "left")
        .withColumn("lender_name", expr(f"coalesce(new_name, {old_name})"))
        .select(*columns)
    )
