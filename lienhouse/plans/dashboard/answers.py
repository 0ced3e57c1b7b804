"""Serve dashboard requests from the published tables without scanning record-level data.

Exported scopes are looked up by key. Other scopes are computed from the aggregates with the same
code that builds the exports, so both paths return the same document. Neither path writes files.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import alias_exprs, literal
from lienhouse.operators.joins import find_skewed_keys, lookup_join
from lienhouse.operators.parallel import run_concurrently
from lienhouse.plans.dashboard.aggregates import Aggregates, refresh_aggregates
from lienhouse.plans.dashboard.documents import response_key
from lienhouse.plans.dashboard.executive import SCOPE_FILTERS
from lienhouse.plans.dashboard.executive_export import (
    EXECUTIVE_RESPONSES,
    executive_responses,
    export_executive,
)
from lienhouse.plans.dashboard.geography_export import (
    GEOGRAPHY_RESPONSES,
    export_geography,
    geography_responses,
    requested_scopes,
)
from lienhouse.plans.dashboard.requests import (
    get_endpoint_filters,
    validate_request,
    validate_requests,
)
from lienhouse.plans.dashboard.search import search_single_query
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import create_small_dataframe

EXPORTS = {"executive": EXECUTIVE_RESPONSES, "geography": GEOGRAPHY_RESPONSES}

# Batch response columns: name -> (SQL type, executive JSON path, geography JSON path).
_RESPONSE_FIELDS = {
    "has_data": ("boolean", "hasData", "hasData"),
    "total_records": ("bigint", "context.totalHmdaRecords", "metrics.totalHmdaRecords"),
    "application_volume": (
        "bigint",
        "kpis.applicationVolume.value",
        "metrics.applicationVolume",
    ),
    "credit_decisions": (
        "bigint",
        "context.creditDecisions",
        "metrics.creditDecisions",
    ),
    "origination_rate": (
        "double",
        "kpis.originationRate.value",
        "metrics.originationRate",
    ),
    "denial_rate": ("double", "kpis.denialRate.value", "metrics.denialRate"),
    "leading_code": ("string", "topLenders[0].lei", "rows[0].code"),
}


def read_exports(spark: SparkSession, *paths: str) -> dict[str, DataFrame]:
    """Read the response tables published under any of the given paths, keyed by endpoint."""
    releases = [Release.open(spark, path) for path in paths]
    return {
        endpoint: release.read(table)
        for release in releases
        for endpoint, table in EXPORTS.items()
        if release.find(table)
    }


@dataclass(frozen=True)
class Dashboard:
    """Serve the executive, geography and search endpoints.

    Parameters are raw query string values; `all` disables a filter. `exports` should be built
    from the same `aggregates`; see `read_exports`.
    """

    aggregates: Aggregates
    lenders: DataFrame
    counties: DataFrame | None = None
    exports: Mapping[str, DataFrame] = field(default_factory=dict)

    def executive(self, **parameters: str | None) -> dict:
        """Return the executive response for a `year`, `state` and `purpose`."""
        return self.answer("executive", parameters)

    def geography(self, **parameters: str | None) -> dict:
        """Return the geography response for a `year`, `state`, `county`, `lender` and `metric`."""
        return self.answer("geography", parameters)

    def answer(self, endpoint: str, parameters: Mapping[str, str | None]) -> dict:
        """Return the full response for one request, validating it before reading any data."""
        scope = validate_request(endpoint, parameters)
        key_predicate = f"response_key = {response_key(map(literal, scope.values()))}"
        rows = []
        if endpoint in self.exports:
            rows = (
                self.exports[endpoint]
                .filter(key_predicate)
                .select("document")
                .collect()
            )
        if not rows:
            compute = (
                self._executive_of if endpoint == "executive" else self._geography_of
            )
            rows = compute(scope).filter(key_predicate).select("document").collect()
        return json.loads(rows[0].document)

    def answer_all(self, requests: DataFrame) -> DataFrame:
        """Return the `status` and key metrics for each logged executive and geography request.

        The status is `invalid`, `empty` (no records in scope) or `ok`. `leading_code` identifies
        the top lender by volume in an executive response, or the top area in a geography response.
        """
        validated_df = validate_requests(requests)
        key_exprs = {
            endpoint: response_key(get_endpoint_filters(endpoint))
            for endpoint in EXPORTS
        }
        executive_df = self.exports.get("executive")
        if executive_df is None:
            executive_df = executive_responses(self.aggregates, self.lenders)
        metrics_df = _extract_response_fields("executive", executive_df)

        unexported_df = requested_scopes(validated_df)
        if "geography" in self.exports:
            exported_df = self.exports["geography"]
            metrics_df = metrics_df.union(
                _extract_response_fields("geography", exported_df)
            )
            is_exported = expr(f"{key_exprs['geography']} = response_key")
            unexported_df = unexported_df.join(
                exported_df.select("response_key"), is_exported, "left_anti"
            )
        if not unexported_df.isEmpty():
            computed_df = self._geography(
                unexported_df, self.aggregates.geography_metrics
            )
            metrics_df = metrics_df.union(
                _extract_response_fields("geography", computed_df)
            )

        key_expr = f"IF(endpoint = 'executive', {key_exprs['executive']}, {key_exprs['geography']})"
        keyed_df = validated_df.selectExpr(
            "request_id", "endpoint", f"IF(is_valid, {key_expr}, NULL) AS response_key"
        )
        join_keys = ["endpoint", "response_key"]
        joined_df = lookup_join(
            keyed_df,
            metrics_df,
            join_keys,
            salt_by=["request_id"],
            frequent=lambda: find_skewed_keys(keyed_df, join_keys),
        )
        status_expr = "nvl2(response_key, IF(has_data, 'ok', 'empty'), 'invalid')"
        return joined_df.selectExpr(
            "request_id", "endpoint", f"{status_expr} AS status", *_RESPONSE_FIELDS
        ).drop("has_data")

    def search(self, query: str = "") -> list[dict]:
        """Return the top 20 lenders matching `query`, best match first."""
        return [
            {
                "lei": row.lei,
                "label": row.lender_label,
                "applicationVolume": row.application_volume,
            }
            for row in search_single_query(
                query, self.lenders, self.aggregates.lender_volume
            ).collect()
        ]

    def _executive_of(self, scope: Mapping[str, str | None]) -> DataFrame:
        filters = {
            scope_filter.field: scope[scope_filter.name]
            for scope_filter in SCOPE_FILTERS
        }
        filtered_aggregates = self.aggregates._replace(
            county_volume=_apply_filters(self.aggregates.county_volume, filters),
            lender_volume=_apply_filters(self.aggregates.lender_volume, filters),
        )
        return executive_responses(filtered_aggregates, self.lenders)

    def _geography_of(self, scope: Mapping[str, str | None]) -> DataFrame:
        scope_exprs = {
            name: f"string({literal(value)})" for name, value in scope.items()
        }
        single_row_df = self.lenders.sparkSession.range(1, numPartitions=1)
        # Filter by year and lender only: parent and peer metrics need rows from other areas.
        filters = {"application_year": scope["scope_year"], "lei": scope["scope_lei"]}
        return self._geography(
            single_row_df.selectExpr(*alias_exprs(scope_exprs), "1L AS request_count"),
            _apply_filters(self.aggregates.geography_metrics, filters),
        )

    def _geography(self, scopes: DataFrame, metrics: DataFrame) -> DataFrame:
        if self.counties is None:
            raise InvalidInputError(
                "A geographic request that was not exported needs the county table"
            )
        unfiltered_df = self.aggregates.geography_metrics
        return geography_responses(
            scopes,
            metrics,
            self.counties,
            self.lenders,
            unfiltered_df,
            keep=lambda df: df,
        )


def publish_dashboard(
    records: DataFrame,
    lenders: DataFrame,
    counties: DataFrame,
    requests: DataFrame,
    root: str,
) -> Dashboard:
    """Publish the aggregates and both exports under `root`; return a `Dashboard` backed by them."""
    aggregates = refresh_aggregates(records, lenders, f"{root}/aggregates")
    metrics_df = aggregates.geography_metrics
    exports = run_concurrently(
        records.sparkSession,
        lambda: export_executive(aggregates, lenders, f"{root}/executive"),
        lambda: export_geography(
            requests, metrics_df, counties, lenders, f"{root}/geography"
        ),
    )
    return Dashboard(
        aggregates, lenders, counties, dict(zip(EXPORTS, exports, strict=True))
    )


def _extract_response_fields(endpoint: str, responses: DataFrame) -> DataFrame:
    field_specs = {
        name: (sql_type, dict(zip(EXPORTS, json_paths, strict=True))[endpoint])
        for name, (sql_type, *json_paths) in _RESPONSE_FIELDS.items()
    }
    return responses.selectExpr(
        "response_key", "parse_json(document) AS parsed"
    ).selectExpr(
        f"'{endpoint}' AS endpoint",
        "response_key",
        *(
            f"variant_get(parsed, '$.{path}', '{sql_type}') AS {name}"
            for name, (sql_type, path) in field_specs.items()
        ),
    )


def _apply_filters(df: DataFrame, filters: Mapping[str, str | None]) -> DataFrame:
    """Apply equality filters to `df`. Filters set to None add no predicate to the scan."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(df[column] == value)
    return df
