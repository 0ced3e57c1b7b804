(SELECT state_code, county AS county_code, tract AS census_tract,
    @whole(source.tract_population) AS tract_population,
    @number(source.tract_minority_population_percent) AS tract_minority_population_percent,
    @number(source.ffiec_msa_md_median_family_income) AS ffiec_msa_md_median_family_income,
    @number(source.tract_to_msa_income_percentage) AS tract_to_msa_income_percentage,
    @whole(source.tract_owner_occupied_units) AS tract_owner_occupied_units,
    @whole(source.tract_one_to_four_family_homes) AS tract_one_to_four_family_homes,
    try_cast(@whole(source.tract_median_age_of_housing_units) AS INT)
        AS tract_median_age_of_housing_units,
    totals.* EXCLUDE (state, county, tract, first_id)
FROM (
    SELECT state_code AS state, @county AS county, coalesce(census_tract, 'UNKNOWN') AS tract,
        min(record_id) FILTER (census_tract IS NOT NULL) AS first_id,
        count(*) AS application_count, @amounts
    FROM loan_applications
    GROUP BY 1, 2, 3) totals
LEFT JOIN (SELECT * EXCLUDE (state_code) FROM loan_applications) source ON record_id = first_id,
LATERAL (SELECT state AS state_code))
