WITH years AS MATERIALIZED (
    SELECT scope_state, scope_purpose, activity_year, @volume AS application_volume, @rates
    FROM @executive_scopes JOIN loan_applications ON @in_executive_scope
    WHERE scope_year = 0
    GROUP BY 1, 2, 3)
SELECT own.*,
    (own.application_volume - earlier.application_volume) / nullif(earlier.application_volume, 0)
        AS volume_change,
    100 * (own.origination_rate - earlier.origination_rate) AS origination_change_points,
    100 * (own.denial_rate - earlier.denial_rate) AS denial_change_points,
    own.activity_year || ' vs ' || earlier.activity_year AS comparison_label,
    own.activity_year = max(own.activity_year) OVER (PARTITION BY own.scope_state, own.scope_purpose)
        AS is_latest
FROM years own
LEFT JOIN years earlier ON earlier.scope_state = own.scope_state
    AND earlier.scope_purpose = own.scope_purpose AND earlier.activity_year = own.activity_year - 1
