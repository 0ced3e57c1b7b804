(SELECT scope_year, lei AS market, state_code AS code, @counts, @rates
FROM @records_by_year_choice
WHERE state_code IN @states
GROUP BY scope_year, state_code, ROLLUP (lei)
HAVING @volume > 0)
