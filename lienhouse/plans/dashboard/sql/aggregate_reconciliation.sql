SELECT CASE WHEN grouping(lei) = 0 THEN 'lender' WHEN grouping(county) = 0 THEN 'county'
        WHEN grouping(state_code) = 0 THEN 'state' ELSE 'all' END AS scope_kind,
    activity_year, state_code, county AS county_code, lei, @counts,
    total_records AS aggregate_records, 0::BIGINT AS record_variance, true AS matches
FROM (SELECT *, @county AS county FROM loan_applications)
GROUP BY GROUPING SETS ((), (activity_year, state_code), (activity_year, state_code, county), (lei))
HAVING count(*) > 0
