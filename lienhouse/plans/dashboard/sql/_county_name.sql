CASE WHEN upper(county) = 'UNKNOWN' THEN 'County not reported' ELSE coalesce(
    (SELECT min(listed.county_name) FROM county_gazetteer listed WHERE geoid = county AND usps = $arg),
    'Unmapped county (' || county || ')') END
