"""SQL expressions for record keys: geography, applicant profile hash, content hash and date."""

from collections.abc import Iterable

from lienhouse.domain import UNKNOWN
from lienhouse.functions.cells import strip
from lienhouse.functions.sql import array
from lienhouse.schema import PROFILE_FIELDS

# A tract code starts with its county code, so fall back to that prefix when the county is null.
COUNTY = f"coalesce(county_code, left(census_tract, 5), '{UNKNOWN}')"
TRACT = f"coalesce(census_tract, '{UNKNOWN}')"


def profile_hash() -> str:
    """Compute the hex SHA-256 of the trimmed profile fields joined with `|`, treating null as empty.

    Padding is rare, so fields are trimmed individually only if the concatenated string contains
    characters other than visible ASCII.
    """
    fields = array(PROFILE_FIELDS)
    raw_expr = f"array_join({fields}, '|', '')"
    trimmed_expr = (
        f"array_join(transform({fields}, field -> {strip('field')}), '|', '')"
    )
    return (
        rf"sha2(IF({raw_expr} RLIKE r'\A[!-~]*+\z', {raw_expr}, {trimmed_expr}), 256)"
    )


def profile_digest() -> str:
    """Build an unambiguous applicant profile key. Requires the `profile_hash` column.

    That hash collides for (`5|`, `3`) and (`5`, `|3`), so it is reused only if no field contains `|`.
    """
    has_separator = f"contains(concat_ws('', {', '.join(PROFILE_FIELDS)}), '|')"
    trimmed_expr = (
        f"transform({array(PROFILE_FIELDS)}, field -> coalesce({strip('field')}, ''))"
    )
    return f"IF({has_separator}, concat('|', sha2(to_json({trimmed_expr}), 256)), profile_hash)"


def profile_hash_from_digest() -> str:
    """Derive `profile_hash`, reusing the `profile_digest` column in the usual case where they match."""
    return f"IF(startswith(profile_digest, '|'), {profile_hash()}, profile_digest)"


def content_digest(string_exprs: Iterable[str]) -> str:
    """Hash a list of strings to 32 bytes so wide rows can be compared without shuffling them.

    JSON encoding preserves field boundaries and distinguishes null from any string, so different
    lists never produce the same hash input.
    """
    return f"unhex(sha2(to_json({array(string_exprs)}), 256))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
