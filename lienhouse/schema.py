"""Mortgage application record fields and the field groups used by jobs."""

from collections.abc import Iterable


def slots(field: str, count: int = 5) -> tuple[str, ...]:
    """Return the numbered column names of a multi-valued field: `field_1`, `field_2`, ..."""
    return tuple(f"{field}_{index}" for index in range(1, count + 1))


def _expand_applicant_fields(*suffixes: str) -> tuple[str, ...]:
    return tuple(
        f"{role}_{suffix}"
        for suffix in suffixes
        for role in ("applicant", "co_applicant")
    )


# Census tract attributes included in each record, and their types in the geography dimension.
TRACT_ATTRIBUTES = {
    "tract_population": "bigint",
    "tract_minority_population_percent": "double",
    "ffiec_msa_md_median_family_income": "double",
    "tract_to_msa_income_percentage": "double",
    "tract_owner_occupied_units": "bigint",
    "tract_one_to_four_family_homes": "bigint",
    "tract_median_age_of_housing_units": "int",
}

DENIAL_REASON_FIELDS = slots("denial_reason", 4)

# The 99 columns of the public loan-level extracts, in file order.
RECORD_FIELDS = (
    "activity_year",
    "lei",
    "derived_msa_md",
    "state_code",
    "county_code",
    "census_tract",
    "conforming_loan_limit",
    "derived_loan_product_type",
    "derived_dwelling_category",
    "derived_ethnicity",
    "derived_race",
    "derived_sex",
    "action_taken",
    "purchaser_type",
    "preapproval",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "loan_amount",
    "loan_to_value_ratio",
    "interest_rate",
    "rate_spread",
    "hoepa_status",
    "total_loan_costs",
    "total_points_and_fees",
    "origination_charges",
    "discount_points",
    "lender_credits",
    "loan_term",
    "prepayment_penalty_term",
    "intro_rate_period",
    "negative_amortization",
    "interest_only_payment",
    "balloon_payment",
    "other_nonamortizing_features",
    "property_value",
    "construction_method",
    "occupancy_type",
    "manufactured_home_secured_property_type",
    "manufactured_home_land_property_interest",
    "total_units",
    "multifamily_affordable_units",
    "income",
    "debt_to_income_ratio",
    *_expand_applicant_fields("credit_score_type"),
    *slots("applicant_ethnicity"),
    *slots("co_applicant_ethnicity"),
    *_expand_applicant_fields("ethnicity_observed"),
    *slots("applicant_race"),
    *slots("co_applicant_race"),
    *_expand_applicant_fields(
        "race_observed", "sex", "sex_observed", "age", "age_above_62"
    ),
    "submission_of_application",
    "initially_payable_to_institution",
    *slots("aus"),
    *DENIAL_REASON_FIELDS,
    *TRACT_ATTRIBUTES,
)

# Fields cast to numeric types during ingest. All others remain strings to preserve leading zeros.
NUMERIC_FIELDS = {
    "activity_year": "bigint",
    "action_taken": "bigint",
    "loan_amount": "double",
    "income": "double",
}

STAGED_FIELDS = tuple(
    field for field in RECORD_FIELDS if field != "applicant_race_observed"
)

# Fields that identify a loan product. The first three are required; the rest are nullable.
REQUIRED_PRODUCT_FIELDS = ("loan_type", "loan_purpose", "lien_status")
PRODUCT_FIELDS = (
    *REQUIRED_PRODUCT_FIELDS,
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "conforming_loan_limit",
)

# Fields that identify an applicant profile. Stored profile hashes depend on this order.
PROFILE_FIELDS = (
    *slots("applicant_ethnicity"),
    "applicant_ethnicity_observed",
    *slots("co_applicant_ethnicity"),
    "co_applicant_ethnicity_observed",
    *slots("applicant_race"),
    *slots("co_applicant_race"),
    "co_applicant_race_observed",
    *_expand_applicant_fields(
        "sex", "sex_observed", "age", "age_above_62", "credit_score_type"
    ),
)

# Metadata columns that trace a raw row to its source; they are not part of the record.
LINEAGE_COLUMNS = ("row_id", "file_id")


def get_record_fields(columns: Iterable[str]) -> list[str]:
    """Return `columns` without the lineage columns."""
    return [column for column in columns if column not in LINEAGE_COLUMNS]
