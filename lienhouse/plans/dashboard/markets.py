"""Compare areas within a market: ranks, map color buckets, leaders, concentration and spread.

`peers` has one row per market and area with applications, holding a `code` and the area measures.
Peers are either the counties of one state or the covered states, so window partitions stay small
regardless of the underlying record count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import STATES
from lienhouse.functions.sql import in_list, unpivot_expr
from lienhouse.operators.measures import pre_aggregate, summarize
from lienhouse.operators.scopes import YEAR, explode_scopes
from lienhouse.plans.dashboard.geography import AREA_MEASURES, state_comparison
from lienhouse.plans.dashboard.requests import MAP_METRICS

STATE_MARKET_KEYS = ("scope_year", "state_code")
NATIONAL_MARKET_KEYS = ("scope_year", "scope_lei")
COLOR_STEPS = 5
SPREAD_PEER_COUNT = 10

_TIEBREAK_ORDER = "application_volume DESC, code"


def county_peers(metrics: DataFrame) -> DataFrame:
    """Return county measures across all lenders per year and covered state (`STATE_MARKET_KEYS`)."""
    covered_df = metrics.filter(in_list("state_code", STATES)).withColumnRenamed(
        "county_code", "code"
    )
    yearly_df = pre_aggregate(
        covered_df, ["application_year", "state_code", "code"], AREA_MEASURES
    )
    # Repartition by market so this aggregation and all downstream windows share one shuffle.
    scoped_df = explode_scopes(yearly_df, YEAR).repartition(*STATE_MARKET_KEYS)
    return summarize(scoped_df, [*STATE_MARKET_KEYS, "code"], AREA_MEASURES).filter(
        "application_volume > 0"
    )


def state_peers(metrics: DataFrame) -> DataFrame:
    """Return measures for the covered states per year and lender filter (`NATIONAL_MARKET_KEYS`)."""
    return state_comparison(metrics).withColumnRenamed("state_code", "code")


def map_ranking(peers: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Compute each peer's table rank and color bucket (0-4) for every map metric.

    Buckets are based on percent rank, so tied values get the same color.
    """
    metric_exprs = {metric: f"double({name})" for metric, name in MAP_METRICS.items()}
    partition_by = f"PARTITION BY {', '.join(market_keys)}, metric"
    lower_peer_count = (
        f"(rank() OVER ({partition_by} ORDER BY metric_value NULLS LAST) - 1)"
    )
    other_peer_count = f"greatest(1, count(metric_value) OVER ({partition_by}) - 1)"
    bucket_expr = f"least({COLOR_STEPS - 1}, int({COLOR_STEPS} * {lower_peer_count} DIV {other_peer_count}))"
    return peers.selectExpr(
        "*", unpivot_expr(metric_exprs, "metric", "metric_value")
    ).selectExpr(
        *market_keys,
        "metric",
        "code",
        "metric_value",
        f"row_number() OVER ({partition_by} ORDER BY metric_value DESC, {_TIEBREAK_ORDER}) AS table_rank",
        f"IF(metric_value IS NULL, NULL, {bucket_expr}) AS color_bucket",
    )


def rank_peers(peers: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Compute each peer's ranks, market volume share and denial-rate gap in percentage points."""
    partition_by = f"PARTITION BY {', '.join(market_keys)}"

    def build_rank_expr(measure: str) -> str:
        row_number_expr = f"row_number() OVER ({partition_by} ORDER BY {measure} DESC, {_TIEBREAK_ORDER})"
        return f"IF({measure} IS NULL, NULL, {row_number_expr})"

    market_denial_rate = f"try_divide(sum(denials) OVER ({partition_by}), sum(credit_decisions) OVER ({partition_by}))"
    return peers.selectExpr(
        *market_keys,
        "code",
        f"int(count(*) OVER ({partition_by})) AS peer_count",
        f"{build_rank_expr('application_volume')} AS volume_rank",
        f"{build_rank_expr('origination_rate')} AS origination_rate_rank",
        f"{build_rank_expr('denial_rate')} AS denial_rate_rank",
        f"application_volume / sum(application_volume) OVER ({partition_by}) AS parent_volume_share",
        f"100 * denial_rate - 100 * {market_denial_rate} AS denial_gap_points",
    )


def market_overview(peers: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Compute each market's metric leaders, top-three volume and denial-rate spread.

    The spread uses the ten peers with the most credit decisions, because rates from small samples
    are noisy. Leaders and the high and low denial-rate peers are full `peers` rows, as structs.
    """
    partition_by = f"PARTITION BY {', '.join(market_keys)}"
    ranked_df = peers.selectExpr(
        "*",
        "struct(*) AS peer",
        f"row_number() OVER ({partition_by} ORDER BY {_TIEBREAK_ORDER}) AS by_volume",
        f"row_number() OVER ({partition_by} ORDER BY credit_decisions DESC, {_TIEBREAK_ORDER}) AS by_decisions",
    )
    is_spread_peer = f"by_decisions <= {SPREAD_PEER_COUNT} AND credit_decisions > 0"

    def build_leader_expr(measure: str) -> str:
        return f"min_by(peer, (-{measure}, by_volume)) FILTER (WHERE {measure} IS NOT NULL)"

    def build_denial_extreme_expr(sign: str) -> str:
        peer_expr = f"min_by(peer, ({sign}denial_rate, by_decisions)) FILTER (WHERE {is_spread_peer})"
        return f"IF(count_if({is_spread_peer}) > 1, {peer_expr}, NULL)"

    return (
        ranked_df.groupBy(*market_keys)
        .agg(
            *(
                expr(f"{build_leader_expr(name)} AS {name}_leader")
                for name in MAP_METRICS.values()
            ),
            expr("sum(application_volume) AS market_volume"),
            expr(
                "sum(application_volume) FILTER (WHERE by_volume <= 3) AS top_three_volume"
            ),
            expr(f"{build_denial_extreme_expr('-')} AS high_denial"),
            expr(f"{build_denial_extreme_expr('+')} AS low_denial"),
        )
        .selectExpr(
            "*",
            "top_three_volume / market_volume AS top_three_share",
            "100 * (high_denial.denial_rate - low_denial.denial_rate) AS denial_spread_points",
        )
    )


def overview_by_code(
    peers: DataFrame, market_keys: Sequence[str], area_level: str
) -> DataFrame:
    """Flatten `market_overview` to peer codes; `area_level` suffixes the high/low denial columns."""
    return market_overview(peers, market_keys).selectExpr(
        *market_keys,
        "application_volume_leader.code AS volume_leader",
        "origination_rate_leader.code AS origination_rate_leader",
        "denial_rate_leader.code AS denial_rate_leader",
        "top_three_share",
        f"high_denial.code AS high_denial_{area_level}",
        f"low_denial.code AS low_denial_{area_level}",
        "denial_spread_points",
    )
