SELECT activity_year, count(*) AS total_records, @volumes, @outcome_counts, @rates,
    withdrawals / nullif(application_volume, 0) AS withdrawal_rate,
    incomplete / nullif(application_volume, 0) AS incomplete_rate,
    sum(loan_amount) AS total_loan_amount, @mean_originated, avg(income) AS average_income,
    median(income) AS median_income,
    (SELECT count(DISTINCT lei) FROM loan_applications) AS distinct_lenders,
    (SELECT count(DISTINCT @county) FROM loan_applications) AS distinct_counties
FROM loan_applications
GROUP BY ROLLUP (activity_year)
