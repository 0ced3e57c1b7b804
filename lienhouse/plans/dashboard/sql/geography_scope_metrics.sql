WITH requests AS (
    SELECT request_id, state IS NOT NULL OR county IS NOT NULL AS has_parent,
        [year, state, county, lender] AS own_scope,
        [year, CASE WHEN county IS NOT NULL THEN state END, NULL, lender] AS parent_scope
    FROM @geographic_requests),
answers AS MATERIALIZED (
    SELECT scope, @counts, @rates
    FROM (SELECT own_scope AS scope FROM requests UNION SELECT parent_scope FROM requests)
    LEFT JOIN loan_applications
        ON (scope[1] IS NULL OR scope[1] = activity_year::VARCHAR)
        AND (scope[2] IS NULL OR scope[2] = state_code)
        AND (scope[3] IS NULL OR scope[3] = @county)
        AND (scope[4] IS NULL OR scope[4] = lei)
    GROUP BY scope)
SELECT request_id, own.total_records > 0 AS has_data, own.* EXCLUDE (scope),
    parent.application_volume AS parent_volume,
    parent.origination_rate AS parent_origination_rate, parent.denial_rate AS parent_denial_rate
FROM requests
JOIN answers own ON own.scope = own_scope
LEFT JOIN answers parent ON parent.scope = parent_scope AND has_parent
