SELECT scope_year, scope_state, scope_purpose,
    (row_number() OVER (PARTITION BY scope_year, scope_state, scope_purpose
        ORDER BY count(*) DESC, lei))::INT AS volume_rank,
    lei, coalesce(label, lei) AS lender_label, count(*) AS application_volume
FROM @executive_scopes JOIN loan_applications ON @in_executive_scope
LEFT JOIN @display_labels USING (lei)
WHERE action_taken <> 6
GROUP BY scope_year, scope_state, scope_purpose, lei, label
QUALIFY volume_rank <= 8
