SELECT column_name, count(*) AS total_rows, count(*) - count(field_value) AS missing_count,
    100 * missing_count / total_rows AS missing_pct, count(DISTINCT field_value) AS distinct_count,
    (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS missing_rank,
    (row_number() OVER (ORDER BY distinct_count DESC, column_name))::INT AS distinct_rank
FROM @profiled_cells
GROUP BY column_name
