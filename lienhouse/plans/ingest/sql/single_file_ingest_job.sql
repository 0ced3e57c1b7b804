WITH statuses AS (
    SELECT file_id, CASE WHEN NOT in_scope THEN 'unsupported' WHEN NOT agrees THEN 'mislabelled'
        ELSE 'loaded' END AS status
    FROM @named_files LEFT JOIN @file_findings USING (file_id)),
counts AS (
    SELECT file_id, count(row_id) AS total_rows,
        count(row_id) - count(rejection_reason) AS valid_rows,
        count(rejection_reason) AS rejected_rows,
        count(*) FILTER (missing_activity_year) AS missing_activity_year,
        count(*) FILTER (missing_lei) AS missing_lei,
        count(*) FILTER (invalid_action_taken) AS invalid_action_taken,
        count(*) FILTER (invalid_loan_amount) AS invalid_loan_amount
    FROM statuses LEFT JOIN @judged_rows USING (file_id)
    WHERE status = 'loaded'
    GROUP BY file_id)
SELECT * FROM statuses LEFT JOIN counts USING (file_id)
