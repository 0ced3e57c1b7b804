SELECT scope_year, scope_state, scope_purpose, outcome AS action_taken,
    ['Originated', 'Approved, not accepted', 'Denied', 'Withdrawn', 'Closed for incompleteness',
        'Purchased loan', 'Preapproval denied', 'Preapproval approved, not accepted'
    ][outcome] AS action_label,
    count(*) FILTER (records.action_taken = outcome) AS record_count,
    record_count / count(*) AS record_share
FROM @executive_scopes JOIN loan_applications records ON @in_executive_scope,
    range(1, 9) outcomes (outcome)
GROUP BY 1, 2, 3, 4
