SELECT activity_year AS application_year, state_code, loan_purpose, lei, lender_name,
    @volume AS application_volume
FROM loan_applications LEFT JOIN lenders USING (lei)
GROUP BY 1, 2, 3, 4, 5
