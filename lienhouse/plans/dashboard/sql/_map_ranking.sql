(WITH readings AS MATERIALIZED (
    SELECT *, unnest(['applicationVolume', 'originationRate', 'denialRate']) AS metric,
        unnest([application_volume, origination_rate, denial_rate]) AS metric_value
    FROM @$arg_peers)
SELECT scope_year, market, metric, code, metric_value,
    (row_number() OVER (PARTITION BY scope_year, market, metric
        ORDER BY metric_value DESC NULLS LAST, application_volume DESC, code))::INT AS table_rank,
    CASE WHEN metric_value IS NOT NULL THEN (
        SELECT least(4, 5 * count(*) FILTER (is_smaller) // greatest(1, count(is_smaller) - 1))::INT
        FROM (
            SELECT peer.metric_value < own.metric_value AS is_smaller
            FROM readings peer
            WHERE peer.scope_year = own.scope_year AND peer.metric = own.metric
                AND peer.market IS NOT DISTINCT FROM own.market)) END AS color_bucket
FROM readings own)
