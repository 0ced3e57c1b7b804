(SELECT *,
    year IS NULL AS missing_activity_year,
    lender IS NULL AS missing_lei,
    action IS NULL OR action < 1 OR action > 8 AS invalid_action_taken,
    coalesce(amount <= 0, false) AS invalid_loan_amount,
    nullif(concat_ws(';',
        CASE WHEN missing_activity_year THEN 'missing_activity_year' END,
        CASE WHEN missing_lei THEN 'missing_lei' END,
        CASE WHEN invalid_action_taken THEN 'invalid_action_taken' END,
        CASE WHEN invalid_loan_amount THEN 'invalid_loan_amount' END), '') AS rejection_reason
FROM (
    SELECT *, @whole(activity_year) AS year, @whole(action_taken) AS action,
        @number(loan_amount) AS amount, @code(state_code) AS state,
        CASE WHEN NOT @is_missing(lei) AND @strip(lei) NOT IN ('', 'NA', 'N/A', 'nan', '<NA>')
            THEN @strip(lei) END AS lender
    FROM extract_rows))
