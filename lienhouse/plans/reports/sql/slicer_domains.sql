SELECT slicer, option_value,
    row_number() OVER (PARTITION BY slicer ORDER BY year, option_value) AS sort_order
FROM (
    SELECT 'year' AS slicer, activity_year::VARCHAR AS option_value, activity_year AS year
    FROM loan_applications
    UNION SELECT 'state', state_code, 0 FROM loan_applications
    UNION SELECT 'purpose', loan_purpose, 0 FROM loan_applications
    UNION SELECT 'county', @county, 0 FROM loan_applications
    UNION SELECT 'lender', lei, 0 FROM loan_applications)
WHERE option_value IS NOT NULL
