SELECT scope_year, scope_state, @purpose_label AS purpose_label, @volumes,
    @decision_share(3) AS denial_rate,
    application_volume / nullif(sum(application_volume) OVER (PARTITION BY scope_year, scope_state), 0)
        AS volume_share
FROM @executive_scopes JOIN loan_applications ON @in_executive_scope
WHERE scope_purpose = 'ALL'
GROUP BY 1, 2, 3
