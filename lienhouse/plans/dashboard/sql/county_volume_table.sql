SELECT activity_year AS application_year, state_code, @county AS county_code, loan_purpose,
    @volume AS application_volume
FROM loan_applications
GROUP BY 1, 2, 3, 4
