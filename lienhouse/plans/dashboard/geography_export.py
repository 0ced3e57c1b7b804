"""Build the full geography response, including text observations, for every requested scope."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lienhouse.domain import ALL_YEARS
from lienhouse.functions.sql import array, decode, literal, struct
from lienhouse.functions.wording import compact, format_percent
from lienhouse.operators.joins import (
    find_skewed_keys,
    null_safe_join,
    lookup_join,
    measure_bytes,
)
from lienhouse.operators.parallel import run_concurrently
from lienhouse.plans.dashboard import documents, geography, markets
from lienhouse.plans.dashboard.documents import json_fields
from lienhouse.plans.dashboard.geography import AREA_MEASURES
from lienhouse.plans.dashboard.requests import (
    MAP_METRICS,
    get_endpoint_filters,
    validate_requests,
)
from lienhouse.session import checkpoint

GEOGRAPHY_RESPONSES = "geography_responses"

# Identifies a response's peer group: the selected state's counties, or the states if none is set.
_MARKET_KEYS = ("scope_year", "scope_state", "scope_lei")
# Each scope row carries its market's full area array, so a task fits far fewer rows than usual.
_SCOPES_PER_TASK = 1_000


def export_geography(
    requests: DataFrame,
    metrics: DataFrame,
    counties: DataFrame,
    lenders: DataFrame,
    output: str,
) -> DataFrame:
    """Publish one JSON document per requested scope and return the published table."""
    scopes_df = checkpoint(requested_scopes(validate_requests(requests)))
    responses_df = geography_responses(scopes_df, metrics, counties, lenders, metrics)
    return documents.publish_documents(responses_df, output, GEOGRAPHY_RESPONSES)


def requested_scopes(validated_requests: DataFrame) -> DataFrame:
    """Count valid geography requests per filter combination, with filter values as strings."""
    return (
        validated_requests.filter("endpoint = 'geography' AND is_valid")
        .withColumn("scope_year", expr("string(scope_year)"))
        .groupBy(*get_endpoint_filters("geography"))
        .agg(expr("count(*) AS request_count"))
    )


def geography_responses(
    scopes: DataFrame,
    metrics: DataFrame,
    counties: DataFrame,
    lenders: DataFrame,
    unfiltered_metrics: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Build the JSON `document` and `response_key` for each scope from `requested_scopes`.

    `metrics` is the published geography aggregate, optionally filtered to the rows the scopes
    need; `unfiltered_metrics` supplies its refresh timestamp. `counties` is the county table.
    `keep` materializes intermediate DataFrames that are read several times.
    """

    def enrich_scopes() -> DataFrame:
        scope_metrics_df = geography.with_scope_metrics(scopes, metrics, keep)
        return keep(geography.with_scope_labels(scope_metrics_df, counties, lenders))

    def compute_peers() -> tuple[DataFrame, int]:
        peers_df = keep(_get_peers(scopes, metrics, counties))
        return peers_df, measure_bytes(peers_df)

    enriched_df, (peers_df, peer_bytes) = run_concurrently(
        scopes.sparkSession, enrich_scopes, compute_peers
    )
    peer_struct = struct(
        **json_fields(AREA_MEASURES),
        code="code",
        state="state_code",
        name="name",
        level="IF(scope_state IS NULL, 'state', 'county')",
        mapped="mapped",
    )
    sort_struct = struct(volume="-application_volume", code="code", item=peer_struct)
    peer_arrays_df = peers_df.groupBy(*_MARKET_KEYS).agg(
        expr(f"sort_array(collect_list({sort_struct})).item AS rows")
    )
    ranks_df = markets.rank_peers(peers_df, _MARKET_KEYS).withColumnsRenamed(
        {"code": "scope_county", "volume_rank": "application_volume_rank"}
    )
    enriched_df = null_safe_join(
        enriched_df, ranks_df, [*_MARKET_KEYS, "scope_county"], "left"
    )
    # Size estimate: a market row holds each peer once in its array and in up to five overview structs.
    enriched_df = lookup_join(
        enriched_df,
        null_safe_join(
            peer_arrays_df,
            markets.market_overview(peers_df, _MARKET_KEYS),
            _MARKET_KEYS,
        ),
        _MARKET_KEYS,
        salt_by=["scope_county", "metric"],
        null_safe=True,
        table_bytes=7 * peer_bytes,
        frequent=lambda: find_skewed_keys(scopes, _MARKET_KEYS, _SCOPES_PER_TASK),
    )
    return documents.with_refreshed_at(enriched_df, unfiltered_metrics).selectExpr(
        "bigint(scope_year) AS scope_year",
        "scope_state",
        "scope_county",
        "scope_lei",
        "metric",
        "request_count",
        "has_data",
        documents.document(_response_fields()),
        f"{documents.response_key(get_endpoint_filters('geography'))} AS response_key",
    )


def _get_peers(scopes: DataFrame, metrics: DataFrame, counties: DataFrame) -> DataFrame:
    # Unrequested lenders only contribute to all-lender totals, so group them under a null LEI.
    requested_lenders_df = scopes.selectExpr(
        "scope_lei AS lei", "scope_lei AS selected"
    ).distinct()
    metrics = lookup_join(
        metrics,
        requested_lenders_df,
        ["lei"],
        salt_by=["county_code"],
        table_bytes=measure_bytes(scopes),
    ).withColumn("lei", col("selected"))
    common_exprs = [
        f"string(nullif(scope_year, {ALL_YEARS})) AS scope_year",
        "scope_lei",
        "state_code",
    ]
    state_peers_df = geography.state_comparison(metrics).selectExpr(
        *common_exprs,
        *AREA_MEASURES,
        "string(NULL) AS scope_state",
        "state_fips AS code",
        "state_name AS name",
        "true AS mapped",
    )
    county_peers_df = geography.county_comparison(metrics, counties).selectExpr(
        *common_exprs,
        *AREA_MEASURES,
        "state_code",
        "county_code",
        "county_name",
        "mapped",
    )
    return null_safe_join(
        state_peers_df.union(county_peers_df),
        scopes.select(*_MARKET_KEYS),
        _MARKET_KEYS,
        "left_semi",
    )


def _response_fields() -> dict[str, str]:
    def build_area_struct(prefix: str) -> str:
        return struct(
            level=f"{prefix}_level", code=f"{prefix}_code", name=f"{prefix}_name"
        )

    lender = struct(lei="scope_lei", label="lender_label")
    parent_metrics = struct(**json_fields(AREA_MEASURES, "parent_{}"))
    observations = (
        f"nvl2(scope_county, {_county_observations()}, {_market_observations()})"
    )
    return {
        "hasData": "has_data",
        "filters": struct(
            year="bigint(scope_year)",
            state="scope_state",
            county="scope_county",
            lender="scope_lei",
            metric="metric",
        ),
        "scope": build_area_struct("scope"),
        "parentScope": f"nvl2(parent_level, {build_area_struct('parent')}, NULL)",
        "metrics": struct(**json_fields(AREA_MEASURES)),
        "parentMetrics": f"nvl2(parent_level, {parent_metrics}, NULL)",
        "rows": "coalesce(rows, array())",
        "observations": f"nvl2(rows, array_compact({observations}), array())",
        "options": struct(
            years=documents.YEAR_OPTIONS,
            states=documents.STATE_OPTIONS,
            selectedLender=f"nvl2(lender_label, {lender}, NULL)",
        ),
        "refreshedAt": "refreshed_at",
    }


def _county_observations() -> str:
    """Build SQL for the selected county's observations: rank, volume share and denial-rate gap."""
    rank_expr = _selected_metric_sql("{}_rank")
    denial_gap_expr = "100 * (denial_rate - parent_denial_rate)"
    share_expr = format_percent(
        "try_divide(application_volume, parent_application_volume)"
    )
    return array(
        [
            _observation_sql(
                "selected-rank",
                f"{rank_expr} IS NOT NULL",
                ("%s ranks #%s", "scope_name", rank_expr),
                (
                    "Its %s is %s; %s counties are compared.",
                    *_format_metric_sql("{}"),
                    "peer_count",
                ),
            ),
            _observation_sql(
                "selected-share",
                "parent_application_volume > 0",
                ("%s of the volume in %s", share_expr, "parent_name"),
                (
                    "%s has %s applications.",
                    "scope_name",
                    compact("application_volume"),
                ),
            ),
            _observation_sql(
                "selected-denial-gap",
                f"{denial_gap_expr} IS NOT NULL",
                ("Denial rate %+.1f points against %s", denial_gap_expr, "parent_name"),
                (
                    "%s of credit decisions are denials here, and %s in the whole state.",
                    format_percent("denial_rate"),
                    format_percent("parent_denial_rate"),
                ),
            ),
        ]
    )


def _market_observations() -> str:
    """Build SQL for state or national observations: leader, concentration and denial-rate spread."""
    leader_expr = _selected_metric_sql("{}_leader")
    metric_name, leader_value = _format_metric_sql("{0}_leader.{0}")
    return array(
        [
            _observation_sql(
                "metric-leader",
                f"{leader_expr} IS NOT NULL",
                ("%s has the highest %s", f"({leader_expr}).name", metric_name),
                (
                    "%s, on %s credit decisions.",
                    leader_value,
                    compact(f"({leader_expr}).credit_decisions"),
                ),
            ),
            _observation_sql(
                "volume-concentration",
                "market_volume > 0",
                ("The three largest areas hold %s", format_percent("top_three_share")),
                (
                    "That is %s of %s applications.",
                    compact("top_three_volume"),
                    compact("market_volume"),
                ),
            ),
            _observation_sql(
                "decision-spread",
                "denial_spread_points IS NOT NULL",
                ("Denial rates lie %.1f points apart", "denial_spread_points"),
                (
                    "Of the areas with the most decisions, %s is highest and %s lowest.",
                    "high_denial.name",
                    "low_denial.name",
                ),
            ),
        ]
    )


def _observation_sql(
    observation_id: str, condition: str, label: tuple[str, ...], detail: tuple[str, ...]
) -> str:
    """Build SQL for an observation struct that is null unless `condition` is true.

    `label` and `detail` each hold a format string followed by its SQL arguments.
    """

    def build_format_expr(template: str, *args: str) -> str:
        return f"format_string({literal(template)}, {', '.join(args)})"

    observation = struct(
        id=literal(observation_id),
        label=build_format_expr(*label),
        detail=build_format_expr(*detail),
    )
    return f"IF({condition}, {observation}, NULL)"


def _selected_metric_sql(template: str) -> str:
    """Build a CASE expression that applies `template` to the measure named by the row's `metric`."""
    branches = (
        f"WHEN '{metric}' THEN {template.format(name)}"
        for metric, name in MAP_METRICS.items()
    )
    return f"CASE metric {' '.join(branches)} END"


def _format_metric_sql(template: str) -> tuple[str, str]:
    """Build SQL for the selected metric's display name and its formatted value from `template`."""
    display_names = {
        metric: name.replace("_", " ") for metric, name in MAP_METRICS.items()
    }
    volume_expr = compact(template.format("application_volume"))
    value_expr = f"IF(metric = 'applicationVolume', {volume_expr}, {format_percent(_selected_metric_sql(template))})"
    return decode("metric", display_names), value_expr
