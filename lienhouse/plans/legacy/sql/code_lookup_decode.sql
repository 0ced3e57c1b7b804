WITH entries AS (
    SELECT lookup_name || ':' || @strip(code) AS entry, @strip(description) AS meaning
    FROM code_lookups
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry ORDER BY entry_id) = 1),
wanted AS (
    SELECT record_id,
        'action_taken:' || action_taken AS action_taken,
        'loan_type:' || loan_type AS loan_type,
        'loan_purpose:' || loan_purpose AS loan_purpose,
        'lien_status:' || lien_status AS lien_status,
        'reverse_mortgage:' || reverse_mortgage AS reverse_mortgage,
        'open_end_line_of_credit:' || open_end_line_of_credit AS open_end_line_of_credit,
        'business_or_commercial_purpose:' || business_or_commercial_purpose
            AS business_or_commercial_purpose,
        'hoepa_status:' || hoepa_status AS hoepa_status,
        'negative_amortization:' || negative_amortization AS negative_amortization,
        'interest_only_payment:' || interest_only_payment AS interest_only_payment,
        'balloon_payment:' || balloon_payment AS balloon_payment,
        'other_nonamortizing_features:' || other_nonamortizing_features
            AS other_nonamortizing_features,
        'construction_method:' || construction_method AS construction_method,
        'occupancy_type:' || occupancy_type AS occupancy_type,
        'manufactured_home_secured_property_type:' || manufactured_home_secured_property_type
            AS manufactured_home_secured_property_type,
        'manufactured_home_land_property_interest:' || manufactured_home_land_property_interest
            AS manufactured_home_land_property_interest,
        'applicant_credit_score_type:' || applicant_credit_score_type
            AS applicant_credit_score_type,
        'co_applicant_credit_score_type:' || co_applicant_credit_score_type
            AS co_applicant_credit_score_type,
        'ethnicity:' || COLUMNS('.*applicant_ethnicity_[1-5]') AS '\0',
        'race:' || COLUMNS('.*applicant_race_[1-5]') AS '\0',
        'sex:' || COLUMNS('.*applicant_sex_observed') AS '\0',
        'ethnicity:' || derived_ethnicity AS derived_ethnicity,
        'race:' || derived_race AS derived_race,
        'sex:' || derived_sex AS derived_sex
    FROM loan_applications)
SELECT record_id, meanings[COLUMNS(* EXCLUDE (record_id, meanings))] AS '\0_description'
FROM wanted, (SELECT map(list(entry), list(meaning)) AS meanings FROM entries)
