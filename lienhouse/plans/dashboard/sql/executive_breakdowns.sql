WITH parts AS (
    SELECT scope_year, scope_state, scope_purpose, breakdown, code, @volumes, @rates,
        application_volume / nullif(sum(application_volume) OVER (
            PARTITION BY scope_year, scope_state, scope_purpose, breakdown), 0) AS volume_share,
        CASE WHEN breakdown = 'year' THEN min(activity_year) END AS year
    FROM (
        SELECT *, unnest(['year', 'purpose', 'state']) AS breakdown,
            unnest([activity_year::VARCHAR, loan_purpose, state_code]) AS code
        FROM @executive_scopes JOIN loan_applications ON @in_executive_scope)
    GROUP BY 1, 2, 3, 4, 5)
SELECT scope_year, scope_state, scope_purpose, breakdown, code,
    (row_number() OVER (PARTITION BY scope_year, scope_state, scope_purpose, breakdown
        ORDER BY year, application_volume DESC, code))::INT AS sort_order,
    application_volume, credit_decisions, origination_rate, denial_rate, volume_share
FROM parts
WHERE code IS NOT NULL
