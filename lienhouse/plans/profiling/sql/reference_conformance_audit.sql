WITH cells AS (
    UNPIVOT (
        SELECT record_id AS id, lei AS lender, state_code AS state,
            COLUMNS(* EXCLUDE (record_id, received_at, activity_year, loan_amount, income))::TEXT
        FROM loan_applications)
    ON COLUMNS(* EXCLUDE (id, lender, state)) INTO NAME field_name VALUE bad_value),
coded AS (
    SELECT *, regexp_replace(
        field_name, '^(?:co_)?applicant_(?:(ethnicity|race)_[1-5]|(sex))$', '\1\2') AS list
    FROM cells),
findings AS (
    SELECT 'code' AS check_kind, * EXCLUDE (list) FROM coded
    WHERE list IN (SELECT lookup_name FROM code_lookups)
        AND NOT EXISTS (FROM code_lookups WHERE lookup_name = list AND @strip(code) = bad_value)
    UNION ALL
    SELECT 'number', * FROM cells
    WHERE @number(bad_value) IS NULL AND (regexp_matches(field_name, '^(tract|ffiec)_') OR field_name IN (
        'loan_to_value_ratio', 'interest_rate', 'rate_spread', 'total_loan_costs',
        'total_points_and_fees', 'origination_charges', 'discount_points', 'lender_credits',
        'loan_term', 'property_value'))
    UNION ALL
    SELECT 'county', * FROM cells
    WHERE field_name = 'county_code'
        AND NOT EXISTS (FROM county_gazetteer WHERE geoid = bad_value AND usps = state))
SELECT check_kind, field_name, bad_value, count(*) AS record_count,
    count(DISTINCT lender) AS lender_count, min(id) AS first_record_id
FROM findings
GROUP BY ALL
