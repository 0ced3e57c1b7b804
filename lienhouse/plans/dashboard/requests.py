"""Parse logged dashboard requests into scope filters, deduplicating repeated log entries."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from lienhouse.domain import ALL, LOAN_PURPOSES, STATES, UNKNOWN, YEARS
from lienhouse.errors import InvalidInputError
from lienhouse.functions.cells import WHITESPACE, normalize_code, strip
from lienhouse.functions.sql import alias_exprs, concat_matching_names, in_list

# Measures available for coloring the map, keyed by request parameter value.
MAP_METRICS = {
    "applicationVolume": "application_volume",
    "originationRate": "origination_rate",
    "denialRate": "denial_rate",
}
DEFAULT_METRIC = "applicationVolume"

# Geographic filter column -> source parameter column.
GEOGRAPHIC_SCOPE = {
    "scope_year": "year_param",
    "scope_state": "state_param",
    "scope_county": "county_param",
    "scope_lei": "lender_param",
}

# Parameters accepted by each endpoint.
ENDPOINTS = {
    "executive": ("year", "state", "purpose"),
    "geography": ("year", "state", "county", "lender", "metric"),
}
# Parameter name -> (filter column, validation regex).
PARAMETERS = {
    "year": ("scope_year", "|".join(map(str, YEARS))),
    "state": ("scope_state", "|".join(STATES)),
    "purpose": ("scope_purpose", "|".join(LOAN_PURPOSES)),
    "county": ("scope_county", f"{UNKNOWN}|[0-9]{{5}}"),
    "lender": ("scope_lei", "[A-Z0-9]{20}"),
    "metric": ("metric", "|".join(MAP_METRICS)),
}
_UPPERCASE_PARAMETERS = ("state", "lender")


def get_endpoint_filters(endpoint: str) -> list[str]:
    """Return the filter columns that identify a response from the endpoint."""
    return [PARAMETERS[name][0] for name in ENDPOINTS[endpoint]]


def validate_request(
    endpoint: str, parameters: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Validate a single request and return the endpoint's filters as strings.

    Applies the same rules as `validate_requests` without running a Spark job. Raises
    `InvalidInputError` listing any unknown or invalid parameters.
    """
    if unknown := sorted(set(parameters) - set(PARAMETERS)):
        raise InvalidInputError(f"Unknown parameters: {unknown}")

    def normalize_parameter(name: str) -> str | None:
        raw_value = parameters.get(name)
        if name == "metric":
            return DEFAULT_METRIC if raw_value is None else raw_value
        if raw_value in (None, "all"):
            return None
        stripped = raw_value.strip(WHITESPACE)
        return (
            stripped.upper()
            if name in _UPPERCASE_PARAMETERS
            else None if stripped == "all" else stripped
        )

    values = {name: normalize_parameter(name) for name in ENDPOINTS[endpoint]}
    invalid = [
        name
        for name, value in values.items()
        if value is not None
        if not re.fullmatch(PARAMETERS[name][1], value)
        or (name == "county" and values["state"] is None)
    ]
    if invalid:
        raise InvalidInputError(f"Invalid parameters: {','.join(invalid)}")
    return dict(zip(get_endpoint_filters(endpoint), values.values(), strict=True))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each executive or geographic request's validation result and, if valid, its filters.

    A filter is null if its parameter is `all`, omitted or not supported by the endpoint.
    """

    def build_filter_expr(name: str) -> str:
        if name == "metric":
            value = f"coalesce(metric_param, '{DEFAULT_METRIC}')"
        elif name in _UPPERCASE_PARAMETERS:
            value = normalize_code(f"nullif({name}_param, 'all')")
        else:
            value = f"nullif({strip(f'{name}_param')}, 'all')"
        supported_endpoints = (
            endpoint for endpoint, names in ENDPOINTS.items() if name in names
        )
        return f"IF({in_list('endpoint', supported_endpoints)}, {value}, NULL)"

    filters = {
        column: build_filter_expr(name) for name, (column, _) in PARAMETERS.items()
    }
    # Each condition evaluates to null for an unset filter, so unset filters pass validation.
    invalid_conditions = {
        name: rf"{column} NOT RLIKE r'\A({pattern})\z'"
        for name, (column, pattern) in PARAMETERS.items()
    }
    invalid_conditions[
        "county"
    ] += " OR (scope_county IS NOT NULL AND scope_state IS NULL)"
    validated_filters = {
        name: f"IF(invalid_fields = '', {name}, NULL)" for name in filters
    }
    validated_filters["scope_year"] = (
        f"try_cast({validated_filters['scope_year']} AS BIGINT)"
    )
    return (
        requests.filter(in_list("endpoint", ENDPOINTS))
        .selectExpr("request_id", "endpoint", *alias_exprs(filters))
        .distinct()
        .selectExpr(
            "*", f"{concat_matching_names(invalid_conditions, ',')} AS invalid_fields"
        )
        .selectExpr(
            "request_id",
            "endpoint",
            "invalid_fields = '' AS is_valid",
            "invalid_fields",
            *alias_exprs(validated_filters),
        )
    )


def normalize_geographic_requests(requests: DataFrame) -> DataFrame:
    """Return each geographic request's filters as trimmed, uppercase, unvalidated strings."""
    filters = {
        name: f"nullif({normalize_code(parameter)}, '{ALL}')"
        for name, parameter in GEOGRAPHIC_SCOPE.items()
    }
    geographic_requests = requests.filter("endpoint = 'geography'")
    return geographic_requests.selectExpr(
        "request_id", *alias_exprs(filters)
    ).distinct()
