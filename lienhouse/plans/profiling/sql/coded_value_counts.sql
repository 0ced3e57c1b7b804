SELECT column_name,
    (row_number() OVER (PARTITION BY column_name
        ORDER BY count(*) DESC, field_value NULLS LAST))::INT AS value_rank,
    field_value, count(*) AS row_count
FROM @profiled_cells
WHERE regexp_full_match(column_name,
    'derived_(ethnicity|race|sex)|action_taken|loan_(type|purpose)|lien_status')
GROUP BY column_name, field_value
QUALIFY value_rank <= 5
