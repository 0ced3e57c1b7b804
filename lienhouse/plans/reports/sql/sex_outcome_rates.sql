SELECT @sex_label AS sex_label, count(*) AS total_records, @volumes, @rates
FROM loan_applications
GROUP BY 1
