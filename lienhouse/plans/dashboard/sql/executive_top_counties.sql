SELECT scope_year, scope_state, scope_purpose,
    (row_number() OVER (PARTITION BY scope_year, scope_state, scope_purpose
        ORDER BY count(*) DESC, state_code, county))::INT AS volume_rank,
    state_code, county AS county_code,
    CASE WHEN county = '' OR upper(county) = 'UNKNOWN' THEN 'Unknown county'
        ELSE state_code || ' ' || chr(183) || ' ' || county END AS county_label,
    count(*) AS application_volume
FROM @executive_scopes
JOIN (SELECT *, @county AS county FROM loan_applications) ON @in_executive_scope
WHERE action_taken <> 6 AND state_code IS NOT NULL
GROUP BY scope_year, scope_state, scope_purpose, state_code, county
QUALIFY volume_rank <= 8
