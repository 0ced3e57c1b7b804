"""The five dimensions and their insert-only merge, which never updates existing members."""

from collections.abc import Callable, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lienhouse.functions.cells import try_parse_number
from lienhouse.functions.records import (
    COUNTY,
    TRACT,
    profile_hash_from_digest,
    profile_digest,
    profile_hash,
)
from lienhouse.functions.sql import alias_exprs
from lienhouse.operators.earliest import aggregate_earliest
from lienhouse.operators.joins import (
    fits_broadcast,
    null_safe_join,
    lookup_join,
    measure_bytes,
    prefilter_by_id_bitmap,
)
from lienhouse.operators.numbering import number_rows
from lienhouse.schema import (
    PRODUCT_FIELDS,
    PROFILE_FIELDS,
    REQUIRED_PRODUCT_FIELDS,
    TRACT_ATTRIBUTES,
)
from lienhouse.session import checkpoint
from lienhouse.sources.releases import Release

# The natural key of the geography dimension, with fallbacks for a missing county or tract.
GEOGRAPHY_KEY_EXPRS = {
    "state_code": "state_code",
    "county_code": COUNTY,
    "census_tract": TRACT,
}


class Dimension(NamedTuple):
    """A dimension definition: table name, surrogate key, natural key and member builders.

    `members` reduces records to one row per natural key (`identity`). `describe` looks up
    additional attributes in the records, for new members only.
    """

    table: str
    key: str
    identity: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def with_profile_digest(records: DataFrame) -> DataFrame:
    """Add the `profile_hash` and `profile_digest` columns if they are missing."""
    for name, expr in (
        ("profile_hash", profile_hash()),
        ("profile_digest", profile_digest()),
    ):
        if name not in records.columns:
            records = records.withColumn(name, F.expr(expr))
    return records


def extract_geographies(
    records: DataFrame, sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per geography, with typed attributes from its earliest record with a tract."""
    order_expr = "IF(census_tract IS NULL, NULL, record_id)"
    earliest = aggregate_earliest(
        records, GEOGRAPHY_KEY_EXPRS, list(TRACT_ATTRIBUTES), order_expr, sums
    )
    casts = {
        name: try_parse_number(name, sql_type)
        for name, sql_type in TRACT_ATTRIBUTES.items()
    }
    return earliest.selectExpr(*GEOGRAPHY_KEY_EXPRS, *alias_exprs(casts), *(sums or ()))


def _build_lender_members(records: DataFrame) -> DataFrame:
    identifiers = records.select("lei").filter("lei IS NOT NULL").distinct()
    return identifiers.selectExpr("lei", "string(NULL) AS lender_name")


def _build_geography_members(records: DataFrame) -> DataFrame:
    return extract_geographies(records.filter("state_code IS NOT NULL"))


def _build_product_members(records: DataFrame) -> DataFrame:
    valid_records = records.filter(
        " AND ".join(f"{f} IS NOT NULL" for f in REQUIRED_PRODUCT_FIELDS)
    )
    count_expr = (
        "coalesce(sum(_records), 0)" if "_records" in records.columns else "count(*)"
    )
    return valid_records.groupBy(*PRODUCT_FIELDS).agg(
        F.expr(f"{count_expr} AS first_load_records")
    )


def _build_profile_members(records: DataFrame) -> DataFrame:
    return (
        with_profile_digest(records)
        .groupBy("profile_digest")
        .agg(
            F.expr("min(record_id) AS first_record_id"),
            F.expr("count(*) AS first_load_records"),
        )
    )


def _with_profile_attributes(members: DataFrame, records: DataFrame) -> DataFrame:
    attributes = records.selectExpr("record_id AS first_record_id", *PROFILE_FIELDS)
    join_keys = ["first_record_id"]
    size_bytes = measure_bytes(members)
    if not fits_broadcast(size_bytes):
        attributes = prefilter_by_id_bitmap(attributes, members.select(*join_keys))
    enriched = lookup_join(
        attributes,
        members,
        join_keys,
        salt_by=join_keys,
        how="inner",
        table_bytes=size_bytes,
    )
    return enriched.withColumn("profile_hash", F.expr(profile_hash_from_digest()))


def _build_hashed_profile_members(records: DataFrame) -> DataFrame:
    return aggregate_earliest(
        records,
        {"profile_hash": profile_hash()},
        PROFILE_FIELDS,
        sums={"first_load_records": "1"},
        keys_follow_columns=True,
    )


def _build_action_members(records: DataFrame) -> DataFrame:
    return records.select("action_taken").filter("action_taken IS NOT NULL").distinct()


LENDER = Dimension("dim_lender", "lei_key", ("lei",), _build_lender_members)
GEOGRAPHY = Dimension(
    "dim_geography",
    "geography_key",
    tuple(GEOGRAPHY_KEY_EXPRS),
    _build_geography_members,
)
LOAN = Dimension("dim_loan", "loan_key", PRODUCT_FIELDS, _build_product_members)
PROFILE = Dimension(
    "dim_applicant_profile",
    "applicant_profile_key",
    ("profile_digest",),
    _build_profile_members,
    _with_profile_attributes,
)
ACTION = Dimension(
    "dim_action_taken", "action_taken_key", ("action_taken",), _build_action_members
)
DIMENSIONS = (LENDER, GEOGRAPHY, LOAN, PROFILE, ACTION)

# These low-cardinality dimensions only need code columns, so they can be aggregated in one pass.
# Geographies and profiles have too many members to share task memory with them.
CODED_DIMENSIONS = (LENDER, LOAN, ACTION)

# Profile dimension for systems that identify profiles only by hash. Not part of the star schema.
HASHED_PROFILE = Dimension(
    "dim_profile_by_hash", PROFILE.key, ("profile_hash",), _build_hashed_profile_members
)


def count_codes(records: DataFrame) -> DataFrame:
    """Count records (`_records`) per lender, per product and per action in a single pass.

    Each row holds the natural key of one dimension and nulls for the others. Building the
    `CODED_DIMENSIONS` from these rows yields the same members as building them from the records.
    """
    natural_keys = [dimension.identity for dimension in CODED_DIMENSIONS]
    grouped = records.groupingSets(natural_keys, *chain(*natural_keys))
    return checkpoint(grouped.agg(F.expr("count(*) AS _records")))


def get_new_members(
    dimension: Dimension, existing: DataFrame | None, records: DataFrame
) -> DataFrame:
    """Return the members of `records` not in `existing`, with surrogate keys above its maximum.

    Surrogate keys are assigned in natural key order, so they are deterministic for a given load.
    """
    return _enrich_members(
        dimension, _assign_surrogate_keys(dimension, existing, records), records
    )


def write_dimension(
    release: Release,
    dimension: Dimension,
    records: DataFrame,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge `records` into the published dimension, or into `initial` if there is none yet."""
    existing = (
        release.read(dimension.table) if release.find(dimension.table) else initial
    )
    new_members = get_new_members(dimension, existing, records)
    return release.write(dimension.table, _union_members(existing, new_members))


def extend_dimension(
    release: Release,
    dimension: Dimension,
    records: DataFrame,
    initial: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Append only the new members, if any. An alternative to `write_dimension` for small batches.

    New members are tagged with `batch_id` if it is provided.
    """
    is_published = release.find(dimension.table) is not None
    existing = release.read(dimension.table) if is_published else initial
    keyed_members = _assign_surrogate_keys(dimension, existing, records)
    new_members = _enrich_members(dimension, keyed_members, records)
    if batch_id is not None:
        new_members = new_members.withColumn("batch_id", lit(batch_id))
    if not is_published:
        return release.write(dimension.table, _union_members(initial, new_members))
    if not keyed_members.isEmpty():
        release.append(dimension.table, _union_members(existing.limit(0), new_members))
    return release.read(dimension.table)


def upsert_dimension(
    dimension: Dimension,
    records: DataFrame,
    warehouse: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge and publish a single dimension, and return the written table."""
    release = Release.draft(records.sparkSession, warehouse)
    merged = write_dimension(release, dimension, records, initial)
    release.publish()
    return merged


def _assign_surrogate_keys(
    dimension: Dimension, existing: DataFrame | None, records: DataFrame
) -> DataFrame:
    members, max_key = dimension.members(records), 0
    if existing is not None:
        existing_keys = existing.select(*dimension.identity)
        members = null_safe_join(
            members, existing_keys, dimension.identity, "left_anti"
        )
        max_key = existing.selectExpr(f"coalesce(max({dimension.key}), 0)").collect()[
            0
        ][0]
    return number_rows(members, dimension.identity, dimension.key, after=max_key)


def _enrich_members(
    dimension: Dimension, members: DataFrame, records: DataFrame
) -> DataFrame:
    return dimension.describe(members, records) if dimension.describe else members


def _union_members(existing: DataFrame | None, new_members: DataFrame) -> DataFrame:
    return (
        new_members
        if existing is None
        else existing.unionByName(new_members, allowMissingColumns=True)
    )
