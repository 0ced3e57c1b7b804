(SELECT DISTINCT request_id, nullif(@code(year_param), 'ALL') AS year,
    nullif(@code(state_param), 'ALL') AS state, nullif(@code(county_param), 'ALL') AS county,
    nullif(@code(lender_param), 'ALL') AS lender
FROM dashboard_requests
WHERE endpoint = 'geography')
