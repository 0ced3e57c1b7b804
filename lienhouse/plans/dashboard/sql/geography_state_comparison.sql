SELECT scope_year, lei AS scope_lei, state_code,
    MAP {'CA': '06', 'FL': '12', 'IL': '17', 'NY': '36', 'TX': '48'}[state_code] AS state_fips,
    @state_name(state_code) AS state_name,
    (row_number() OVER (PARTITION BY scope_year, lei ORDER BY @volume DESC, state_fips))::INT
        AS sort_order,
    @counts, @rates
FROM @records_by_year_choice
WHERE state_code IN @states
GROUP BY scope_year, state_code, ROLLUP (lei)
HAVING @volume > 0
