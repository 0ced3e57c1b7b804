SELECT field_name, code, count(*) AS application_count,
    100 * count(*) / (SELECT count(*) FROM loan_applications) AS percentage
FROM loan_applications UNPIVOT INCLUDE NULLS (code FOR field_name IN (loan_purpose, occupancy_type))
GROUP BY field_name, code
