(WITH ranked AS MATERIALIZED (
    SELECT *, @rank_in_market(application_volume) AS by_volume,
        @rank_in_market(origination_rate) AS by_origination,
        @rank_in_market(denial_rate) AS by_denial, @rank_in_market(credit_decisions) AS by_decisions
    FROM @$arg_peers),
leaders AS (
    SELECT scope_year, market, min(code) FILTER (by_volume = 1) AS volume_leader,
        min(code) FILTER (by_origination = 1) AS origination_rate_leader,
        min(code) FILTER (by_denial = 1) AS denial_rate_leader,
        sum(application_volume) FILTER (by_volume <= 3) / sum(application_volume) AS top_three_share
    FROM ranked
    GROUP BY 1, 2),
spreads AS (
    SELECT scope_year, market,
        first(code ORDER BY denial_rate DESC, by_decisions) AS high_denial_$arg,
        first(code ORDER BY denial_rate, by_decisions) AS low_denial_$arg,
        100 * (max(denial_rate) - min(denial_rate)) AS denial_spread_points
    FROM ranked
    WHERE by_decisions <= 10 AND credit_decisions > 0
    GROUP BY 1, 2
    HAVING count(*) >= 2)
SELECT leaders.*, spreads.* EXCLUDE (scope_year, market)
FROM leaders LEFT JOIN spreads ON spreads.scope_year = leaders.scope_year
    AND spreads.market IS NOT DISTINCT FROM leaders.market)
