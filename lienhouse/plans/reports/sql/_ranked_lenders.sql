(SELECT scope_year, lei, count(*) AS lender_volume,
    (row_number() OVER (PARTITION BY scope_year ORDER BY count(*) DESC, lei))::INT AS place
FROM @records_by_year_choice
WHERE action_taken <> 6
GROUP BY scope_year, lei)
