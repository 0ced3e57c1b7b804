SELECT @utc_day(received_at) AS load_date, state_code, count(*) AS total_records,
    count(*) FILTER (year(@utc_day(received_at)) - activity_year > 1) AS late_records,
    count(*) - count(census_tract) AS missing_tract_records,
    count(*) - count(loan_amount) AS missing_amount_records, sum(loan_amount) AS total_loan_amount
FROM loan_applications
GROUP BY 1, 2
