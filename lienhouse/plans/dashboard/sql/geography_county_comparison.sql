SELECT scope_year, lei AS scope_lei, state_code, county AS county_code,
    @county_name(state_code) AS county_name,
    EXISTS (FROM county_gazetteer WHERE geoid = county AND usps = state_code) AS mapped,
    * EXCLUDE (scope_year, lei, state_code, county)
FROM (
    SELECT scope_year, lei, state_code, @county AS county, @counts, @rates
    FROM @records_by_year_choice
    WHERE state_code IN @states
    GROUP BY scope_year, state_code, county, ROLLUP (lei)
    HAVING @volume > 0)
