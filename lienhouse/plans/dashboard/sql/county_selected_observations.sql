SELECT scope_year, market AS state_code, code AS county_code,
    (count(*) OVER peers)::INT AS peer_count,
    @rank_in_market(application_volume) AS volume_rank,
    @rank_in_market(origination_rate) AS origination_rate_rank,
    @rank_in_market(denial_rate) AS denial_rate_rank,
    application_volume / sum(application_volume) OVER peers AS parent_volume_share,
    100 * denial_rate - 100 * sum(denials) OVER peers / sum(credit_decisions) OVER peers
        AS denial_gap_points
FROM @county_peers
WINDOW peers AS (PARTITION BY scope_year, market)
