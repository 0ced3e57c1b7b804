SELECT grouping(activity_year, state, purpose)::INT AS rollup_level,
    CASE grouping(activity_year) WHEN 1 THEN 0 ELSE activity_year END AS application_year,
    CASE grouping(state) WHEN 1 THEN 'ALL' ELSE state END AS state_code,
    CASE grouping(purpose) WHEN 1 THEN 'ALL' ELSE purpose END AS loan_purpose,
    count(*) AS total_records, @volumes, @outcome_counts,
    sum(loan_amount) FILTER (action_taken = 1) AS originated_loan_amount_sum,
    count(loan_amount) FILTER (action_taken = 1) AS originated_loan_amount_count,
    avg(income) AS average_income, median(income) AS median_income
FROM (SELECT * RENAME (state_code AS state, loan_purpose AS purpose) FROM loan_applications)
GROUP BY CUBE (activity_year, state, purpose)
HAVING count(*) > 0
