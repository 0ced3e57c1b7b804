SELECT application_year, state_code, lei, lender_name, @counts
FROM (
    SELECT year AS application_year, state_code, lender AS lei, action AS action_taken
    FROM @accepted_rows
    WHERE folder = 'main' AND rejection_reason IS NULL
        AND NOT (@is_missing(loan_type) OR @is_missing(loan_purpose) OR @is_missing(lien_status)))
LEFT JOIN lenders USING (lei)
GROUP BY 1, 2, 3, 4
