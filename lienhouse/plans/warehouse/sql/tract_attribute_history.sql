WITH snapshots AS (
    SELECT census_tract, activity_year, struct_pack(*COLUMNS('^(tract_|ffiec_)')) AS attributes
    FROM loan_applications
    WHERE census_tract IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY census_tract, activity_year)),
changes AS (
    SELECT * FROM snapshots
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY census_tract ORDER BY activity_year))
SELECT census_tract, (row_number() OVER versions)::INT AS version_no,
    activity_year AS valid_from_year, lead(activity_year) OVER versions AS valid_to_year,
    valid_to_year IS NULL AS is_current, attributes.*
FROM changes
WINDOW versions AS (PARTITION BY census_tract ORDER BY activity_year)
