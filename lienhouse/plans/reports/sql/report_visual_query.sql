SELECT activity_year AS application_year, @report_state AS state_name,
    @purpose_label AS purpose_label, count(*) AS total_records, @volumes, @rates, @mean_originated,
    median(income) AS median_income
FROM loan_applications
WHERE state_code || loan_type || loan_purpose || lien_status IS NOT NULL
GROUP BY 1, 2, 3
