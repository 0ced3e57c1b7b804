SELECT activity_year AS application_year, state_code, @county AS county_code, lei, @counts
FROM loan_applications
GROUP BY 1, 2, 3, 4
