SELECT file_id, rejection_reason, count(*) AS row_count, min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM @judged_rows
GROUP BY 1, 2
