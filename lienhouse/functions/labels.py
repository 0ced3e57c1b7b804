"""Display labels for coded values in reports and dashboards."""

from lienhouse.domain import LOAN_PURPOSES, OUTCOMES, STATE_NAMES, STATES, UNKNOWN
from lienhouse.functions.sql import decode, literal, in_list
from lienhouse.schema import slots

_DEFAULT_LABEL = literal("Unknown")

# Labels keyed by `applicant_sex` code.
SEX_LABELS = {
    "1": "Male",
    "2": "Female",
    "3": "Information not provided",
    "4": "Not applicable",
    "6": "Both selected",
}

# Broad race groups mapped to their race codes.
RACE_GROUPS = {
    "American Indian or Alaska Native": ("1",),
    "Asian": ("2", "21", "22", "23", "24", "25", "26", "27"),
    "Black or African American": ("3",),
    "Native Hawaiian or Other Pacific Islander": ("4", "41", "42", "43", "44"),
    "White": ("5",),
    "Information not provided": ("6",),
    "Not applicable": ("7",),
}
MULTIPLE_RACES = "Multiple races reported"
RACE_LABELS = (*RACE_GROUPS, MULTIPLE_RACES, "Unknown")
RACE_FIELDS = slots("applicant_race")

# Income bands keyed by sort order, and the exclusive upper bounds (in thousands) of bands 1-4.
INCOME_BANDS = {
    1: "Under $50K",
    2: "$50K-$99K",
    3: "$100K-$149K",
    4: "$150K-$249K",
    5: "$250K+",
    99: "Income not reported",
}
INCOME_BAND_UPPER_BOUNDS = (50, 100, 150, 250)

# County codes that the report treats as "not reported".
_MISSING_COUNTY_CODES = ("", UNKNOWN, "NA", "N/A", "NULL")


def action_label(action: str) -> str:
    """Map an action code to its full report label."""
    return decode(
        action,
        {code: outcome.label for code, outcome in OUTCOMES.items()},
        _DEFAULT_LABEL,
    )


def short_action_label(action: str) -> str:
    """Map an action code to a short label for chart axes."""
    labels = {code: outcome.short_label for code, outcome in OUTCOMES.items()}
    return decode(action, labels, _DEFAULT_LABEL)


def purpose_label(purpose: str) -> str:
    """Map a loan purpose code to its label."""
    return decode(purpose, LOAN_PURPOSES, _DEFAULT_LABEL)


def sex_label(sex: str) -> str:
    """Map an applicant sex code to its label."""
    return decode(sex, SEX_LABELS, _DEFAULT_LABEL)


def state_name(state: str) -> str:
    """Return the name of a covered state, the code for other states, or `Unknown` if missing."""
    return decode(state, STATE_NAMES, f"IF({state} <> '', {state}, {_DEFAULT_LABEL})")


def county_label(state: str, county: str) -> str:
    """Build the report's county label, such as `TX - 48001`."""
    return f"""CASE
        WHEN {in_list(f"upper(trim({county}))", _MISSING_COUNTY_CODES)} THEN 'Unknown county'
        WHEN coalesce({state}, '') = '' THEN concat('Unknown - ', {county})
        WHEN {in_list(state, STATES)} THEN concat({state}, ' - ', {county})
        ELSE 'Unmapped county'
    END"""


def official_county_name(county: str, reference_name: str) -> str:
    """Return the county's reference name, or a placeholder if it is unreported or unmapped."""
    return f"""CASE
        WHEN upper({county}) = '{UNKNOWN}' THEN 'County not reported'
        ELSE coalesce({reference_name}, concat('Unmapped county (', {county}, ')'))
    END"""


def plain_lender_label(lei: str, name: str) -> str:
    """Return the lender's name, falling back to its LEI. Duplicate names are not disambiguated."""
    return f"coalesce(nullif(trim({name}), ''), {lei})"


def income_band_order(income: str) -> str:
    """Map an income to its `INCOME_BANDS` key. Negative incomes fall in the lowest band."""
    branches = (
        f"WHEN {income} < {bound} THEN {band}"
        for band, bound in enumerate(INCOME_BAND_UPPER_BOUNDS, 1)
    )
    return f"CASE WHEN {income} IS NULL THEN 99 {' '.join(branches)} ELSE 5 END"


def income_band(band_order: str) -> str:
    """Map an income band key to its label."""
    return decode(band_order, INCOME_BANDS)


def race_label() -> str:
    """Derive a single label from the five applicant race fields, ignoring unmapped codes."""
    groups = ", ".join(_race_group(f"trim({field})") for field in RACE_FIELDS)
    return f"""IF(
        least({groups}) <> greatest({groups}),
        {literal(MULTIPLE_RACES)},
        coalesce({groups}, {_DEFAULT_LABEL})
    )"""


def _race_group(code: str) -> str:
    pairs = (
        f"'{race_code}', '{group}'"
        for group, codes in RACE_GROUPS.items()
        for race_code in codes
    )
    return f"map({', '.join(pairs)})[{code}]"
