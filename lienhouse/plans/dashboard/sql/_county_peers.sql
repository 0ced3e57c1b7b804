(SELECT scope_year, state_code AS market, @county AS code, @counts, @rates
FROM @records_by_year_choice
WHERE state_code IN @states
GROUP BY 1, 2, 3
HAVING @volume > 0)
