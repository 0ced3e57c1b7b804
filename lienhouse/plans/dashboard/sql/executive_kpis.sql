SELECT scope_year, scope_state, scope_purpose, count(record_id) > 0 AS has_data,
    count(record_id) AS total_records, CASE WHEN has_data THEN @volume END AS application_volume,
    @decisions AS credit_decisions, @action(1) AS originations, @action(3) AS denials,
    @action(6) AS purchased_loans, @rates, @mean_originated, median(income) AS median_income
FROM @executive_scopes LEFT JOIN loan_applications ON @in_executive_scope
GROUP BY 1, 2, 3
