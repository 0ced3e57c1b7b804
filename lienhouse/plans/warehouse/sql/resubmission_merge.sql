WITH stored AS (
    SELECT activity_year, state_code, count(*) AS size, sum(loan_amount) AS total
    FROM loan_applications
    GROUP BY 1, 2),
incoming AS (
    SELECT year, state, count(*) AS size, sum(amount) AS total
    FROM @named_files JOIN @judged_rows USING (file_id)
    WHERE folder = 'resubmission' AND year = file_year AND state = file_state
        AND rejection_reason IS NULL
    GROUP BY 1, 2)
SELECT coalesce(year, activity_year) AS activity_year, coalesce(state, state_code) AS state_code,
    year IS NOT NULL AS replaced, coalesce(stored.size, 0) AS rows_before,
    coalesce(incoming.size, stored.size) AS rows_after,
    CASE WHEN replaced THEN incoming.total ELSE stored.total END AS total_loan_amount
FROM stored FULL JOIN incoming ON year = activity_year AND state = state_code
