"""Validate accepted records against the code lists, numeric format and county reference data."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from lienhouse.functions.cells import number, strip
from lienhouse.functions.sql import in_list, unpivot_expr
from lienhouse.operators.joins import lookup_join
from lienhouse.schema import NUMERIC_FIELDS, RECORD_FIELDS, TRACT_ATTRIBUTES, slots
from lienhouse.sources.tables import create_small_dataframe

# Maps each field to its code list. A field is only validated if that list exists in the lookups.
CODE_LISTS = {
    **{field: field for field in RECORD_FIELDS if field not in NUMERIC_FIELDS},
    "action_taken": "action_taken",
    **{
        field: attribute
        for role in ("applicant", "co_applicant")
        for attribute in ("ethnicity", "race")
        for field in slots(f"{role}_{attribute}")
    },
    "applicant_sex": "sex",
    "co_applicant_sex": "sex",
}

# String fields whose values must parse as numbers.
NUMBER_FIELDS = (
    "loan_to_value_ratio",
    "interest_rate",
    "rate_spread",
    "total_loan_costs",
    "total_points_and_fees",
    "origination_charges",
    "discount_points",
    "lender_credits",
    "loan_term",
    "property_value",
    *TRACT_ATTRIBUTES,
)

_VIOLATION_KEYS = ("check_kind", "field_name", "bad_value")


def nonconforming_values(
    records: DataFrame, lookups: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return each field's invalid values, with counts of the affected records and lenders.

    Nulls pass validation. Case, padding and leading zeros are significant. Only invalid values
    are shuffled.
    """
    violations_by_check = {
        "code": _unlisted_codes(records, lookups),
        "number": _unpivot_non_null(records, NUMBER_FIELDS).filter(
            f"{number('bad_value')} IS NULL"
        ),
        "county": _unlisted_counties(records, gazetteer),
    }
    violations = (
        df.withColumn("check_kind", lit(kind)).select(
            *_VIOLATION_KEYS, "lei", "record_id"
        )
        for kind, df in violations_by_check.items()
    )
    return (
        reduce(DataFrame.union, violations)
        .groupBy(*_VIOLATION_KEYS)
        .agg(
            expr("count(*) AS record_count"),
            expr("count(DISTINCT lei) AS lender_count"),
            expr("min(record_id) AS first_record_id"),
        )
    )


def _unpivot_non_null(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    values = unpivot_expr(
        {field: f"string({field})" for field in fields}, "field_name", "bad_value"
    )
    unpivoted = records.selectExpr("record_id", "lei", "state_code", values)
    return unpivoted.filter("bad_value IS NOT NULL")


def _unlisted_codes(records: DataFrame, lookups: DataFrame) -> DataFrame:
    list_names = lookups.filter(in_list("lookup_name", CODE_LISTS.values())).select(
        "lookup_name"
    )
    available_lists = {row.lookup_name for row in list_names.distinct().collect()}
    list_by_field = {
        field: name for field, name in CODE_LISTS.items() if name in available_lists
    }
    if not list_by_field:
        return _unpivot_non_null(records, ["lei"]).limit(0)
    field_mapping = create_small_dataframe(
        records.sparkSession, [*list_by_field.items()], "field_name string, list string"
    )
    valid_codes = lookups.join(
        broadcast(field_mapping), expr("lookup_name = list")
    ).selectExpr("field_name", f"{strip('code')} AS bad_value")
    return _anti_join_lookup(_unpivot_non_null(records, list_by_field), valid_codes)


def _unlisted_counties(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    counties = gazetteer.selectExpr("usps AS state_code", "geoid AS bad_value")
    return _anti_join_lookup(_unpivot_non_null(records, ["county_code"]), counties)


def _anti_join_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return lookup_join(
        df, lookup, lookup.columns, salt_by=["record_id"], how="left_anti"
    )
