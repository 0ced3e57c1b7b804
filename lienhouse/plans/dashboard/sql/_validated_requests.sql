(WITH sent AS (
    SELECT DISTINCT request_id, endpoint, endpoint = 'geography' AS is_geographic,
        coalesce(year_param, 'all') AS year,
        CASE WHEN state_param <> 'all' THEN upper(state_param) ELSE 'all' END AS state,
        CASE WHEN is_geographic THEN 'all' ELSE coalesce(purpose_param, 'all') END AS purpose,
        CASE WHEN is_geographic THEN coalesce(county_param, 'all') ELSE 'all' END AS county,
        CASE WHEN is_geographic AND lender_param <> 'all' THEN upper(lender_param) ELSE 'all' END
            AS lender,
        coalesce(metric_param, 'applicationVolume') AS metric
    FROM dashboard_requests
    WHERE endpoint IN ('executive', 'geography')),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN NOT regexp_full_match(year, 'all|202[345]') THEN 'year' END,
        CASE WHEN state <> 'all' AND state NOT IN @states THEN 'state' END,
        CASE WHEN NOT regexp_full_match(purpose, 'all|[1245]|3[12]') THEN 'purpose' END,
        CASE WHEN county <> 'all'
            AND (state = 'all' OR NOT regexp_full_match(county, 'UNKNOWN|[0-9]{5}')) THEN 'county' END,
        CASE WHEN NOT regexp_full_match(lender, 'all|[A-Z0-9]{20}') THEN 'lender' END,
        CASE WHEN is_geographic AND metric NOT IN ('applicationVolume', 'originationRate', 'denialRate')
            THEN 'metric' END) AS invalid_fields
    FROM (
        SELECT * REPLACE (@strip(year) AS year, @strip(state) AS state, @strip(purpose) AS purpose,
            @strip(county) AS county, @strip(lender) AS lender)
        FROM sent))
SELECT request_id, endpoint, invalid_fields = '' AS is_valid, invalid_fields,
    (CASE WHEN is_valid THEN nullif(year, 'all') END)::BIGINT AS scope_year,
    CASE WHEN is_valid THEN nullif(state, 'all') END AS scope_state,
    CASE WHEN is_valid THEN nullif(purpose, 'all') END AS scope_purpose,
    CASE WHEN is_valid THEN nullif(county, 'all') END AS scope_county,
    CASE WHEN is_valid THEN nullif(lender, 'all') END AS scope_lei,
    CASE WHEN is_valid AND is_geographic THEN metric END AS metric
FROM judged)
