(SELECT row_id, rule.place, rule.name, coalesce(NOT rule.passes, false) AS fails
FROM (
    SELECT row_id, unnest([
        {place: 1, name: 'required_not_null', passes: year IS NOT NULL AND lender IS NOT NULL
            AND tract IS NOT NULL AND amount IS NOT NULL AND action IS NOT NULL},
        (2, 'activity_year', year BETWEEN 2023 AND 2025),
        (3, 'lei', regexp_full_match(lender, '[A-Z0-9]{20}')),
        (4, 'state_code', regexp_full_match(state, '[A-Za-z]{2}')),
        (5, 'county_code', regexp_full_match(county, '[0-9]{5}')),
        (6, 'census_tract', regexp_full_match(tract, '[0-9]{11}')),
        (7, 'loan_amount', amount > 0),
        (8, 'income', @number(income) >= 0),
        (9, 'applicant_age', @number(applicant_age) BETWEEN 0 AND 110),
        (10, 'co_applicant_age', @number(co_applicant_age) BETWEEN 0 AND 110),
        (11, 'loan_to_value_ratio', @number(loan_to_value_ratio) BETWEEN 0 AND 500),
        (12, 'debt_to_income_ratio', @number(debt_to_income_ratio) BETWEEN 0 AND 1000),
        (13, 'interest_rate', @number(interest_rate) BETWEEN 0 AND 30),
        (14, 'rate_spread', @number(rate_spread) BETWEEN -10 AND 30),
        (15, 'hoepa_status', @whole(hoepa_status) IN (1, 2, 3)),
        (16, 'action_taken', action BETWEEN 1 AND 8),
        (17, 'loan_type', @whole(loan_type) IN (1, 2, 3, 4)),
        (18, 'loan_purpose', @whole(loan_purpose) IN (1, 2, 3)),
        (19, 'lien_status', @whole(lien_status) IN (1, 2, 3))]) AS rule
    FROM (
        SELECT *, @whole(activity_year) AS year, @whole(action_taken) AS action,
            @number(loan_amount) AS amount,
            nullif(coalesce(@strip(lei), ''), 'NA') AS lender,
            nullif(coalesce(@strip(state_code), ''), 'NA') AS state,
            nullif(coalesce(@strip(county_code), ''), 'NA') AS county,
            nullif(coalesce(@strip(census_tract), ''), 'NA') AS tract
        FROM extract_rows)))
