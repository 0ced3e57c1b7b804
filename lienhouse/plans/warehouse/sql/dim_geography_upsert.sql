SELECT state_code, county_code, census_tract, geography_key, geography_key AS previous_key,
    false AS is_new, COLUMNS('^(tract_|ffiec_)')
FROM geographies
UNION ALL
SELECT state_code, county_code, census_tract,
    (SELECT coalesce(max(geography_key), 0) FROM geographies)
        + row_number() OVER (ORDER BY state_code, county_code, census_tract),
    NULL, true, COLUMNS('^(tract_|ffiec_)')
FROM @record_places ANTI JOIN geographies USING (state_code, county_code, census_tract)
WHERE state_code IS NOT NULL
