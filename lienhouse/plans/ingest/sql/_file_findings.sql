(SELECT file_id, count(row_id) AS total_rows,
    count(row_id) FILTER (bad_year) AS bad_year_rows,
    count(row_id) FILTER (bad_state) AS bad_state_rows,
    coalesce(array_to_string(list_sort(list(DISTINCT activity_year)
        FILTER (bad_year AND activity_year <> ''))[1:5], '|'), '') AS bad_year_samples,
    coalesce(array_to_string(list_sort(list(DISTINCT state_code)
        FILTER (bad_state AND state_code <> ''))[1:5], '|'), '') AS bad_state_samples,
    CASE WHEN file_kind = 'state' THEN '' ELSE concat_ws('|',
        CASE WHEN count(*) FILTER (state = 'CA') = 0 THEN 'CA' END,
        CASE WHEN count(*) FILTER (state = 'FL') = 0 THEN 'FL' END,
        CASE WHEN count(*) FILTER (state = 'IL') = 0 THEN 'IL' END,
        CASE WHEN count(*) FILTER (state = 'NY') = 0 THEN 'NY' END,
        CASE WHEN count(*) FILTER (state = 'TX') = 0 THEN 'TX' END) END AS missing_states,
    bad_year_rows + bad_state_rows = 0 AND missing_states = '' AS agrees
FROM (
    SELECT *, year IS DISTINCT FROM file_year AS bad_year,
        CASE WHEN file_kind = 'state' THEN state IS DISTINCT FROM file_state
            ELSE state IS NULL OR state NOT IN @states END AS bad_state
    FROM @named_files LEFT JOIN @judged_rows USING (file_id)
    WHERE file_kind <> 'ignored')
GROUP BY file_id, file_kind)
