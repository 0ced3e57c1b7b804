WITH cells AS (SELECT coalesce(COLUMNS(* EXCLUDE (row_id, file_id)), '') AS '\0' FROM extract_rows),
groups AS (
    SELECT 'composite' AS key_name, count(*) AS size
    FROM cells
    GROUP BY activity_year, lei, census_tract, loan_amount, action_taken
    UNION ALL
    SELECT 'all_fields', count(*) FROM cells GROUP BY cells)
SELECT key_name, sum(size)::BIGINT AS total_rows, count(*) AS distinct_keys,
    count(*) FILTER (size > 1) AS repeated_keys, max(size) AS largest_group,
    largest_group = 1 AS is_unique
FROM groups
GROUP BY key_name
