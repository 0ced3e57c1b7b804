WITH counties AS (
    SELECT geoid AS county_fips, usps AS state_code, county_name,
        @number(intptlat) AS internal_latitude, @number(intptlong) AS internal_longitude,
        2025 AS source_vintage
    FROM county_gazetteer
    WHERE usps IN @states)
SELECT *, (
    SELECT histogram(state_code) = MAP {'CA': 58, 'FL': 67, 'IL': 102, 'NY': 62, 'TX': 254}
        AND count(*) = count(DISTINCT county_fips) FILTER (
            regexp_full_match(county_fips, '[0-9]{5}') AND county_name IS NOT NULL
            AND internal_latitude IS NOT NULL AND internal_longitude IS NOT NULL)
    FROM counties) AS published
FROM counties
