WITH received AS (
    SELECT *, year(@utc_day(received_at)) AS received_year,
        least(greatest(received_year - 2023, 1), 3) AS batch,
        state_code || loan_type || loan_purpose || lien_status IS NOT NULL AS is_fact
    FROM loan_applications),
facts AS (FROM received WHERE is_fact),
arrivals AS (
    SELECT 'lender' AS kind, min(batch) AS batch FROM facts ANTI JOIN lenders USING (lei) GROUP BY lei
    UNION ALL
    SELECT 'geography', min(batch)
    FROM (SELECT batch, state_code, @county AS county, coalesce(census_tract, 'UNKNOWN') AS tract
        FROM facts)
    ANTI JOIN (SELECT state_code, county_code AS county, census_tract AS tract FROM geographies)
        USING (state_code, county, tract)
    GROUP BY state_code, county, tract
    UNION ALL
    SELECT 'loan', min(batch) FROM facts
    GROUP BY loan_type, loan_purpose, lien_status, reverse_mortgage, open_end_line_of_credit,
        business_or_commercial_purpose, conforming_loan_limit
    UNION ALL
    SELECT 'profile', min(batch)
    FROM (SELECT batch, [coalesce(@strip(cell), '') FOR cell IN [@profile_fields]] AS profile
        FROM facts)
    GROUP BY profile)
SELECT n::INT AS batch_id,
    (SELECT count(*) FROM received WHERE batch = n AND NOT is_fact) AS quarantined_records,
    (SELECT count(*) FROM facts WHERE batch = n) AS facts_added,
    (SELECT count(*) FROM facts WHERE batch = n AND activity_year < received_year - 1) AS late_facts,
    (SELECT count(*) FROM arrivals WHERE batch = n AND kind = 'lender') AS new_lenders,
    (SELECT count(*) FROM arrivals WHERE batch = n AND kind = 'geography') AS new_geographies,
    (SELECT count(*) FROM arrivals WHERE batch = n AND kind = 'loan') AS new_loans,
    (SELECT count(*) FROM arrivals WHERE batch = n AND kind = 'profile') AS new_profiles,
    (SELECT count(*) FROM facts WHERE batch <= n) AS facts_after,
    (SELECT sum(loan_amount) FROM facts WHERE batch <= n) AS loan_amount_after
FROM range(1, 4) AS batches(n)
