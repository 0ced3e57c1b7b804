WITH accepted AS MATERIALIZED @accepted_rows,
sectioned AS (
    SELECT 'all' AS section, 'all' AS item, * FROM accepted
    UNION ALL SELECT 'file', file_name, * FROM accepted
    UNION ALL SELECT 'year', year::VARCHAR, * FROM accepted
    UNION ALL SELECT 'state', state, * FROM accepted)
SELECT folder, section, item, count(*) AS total_rows,
    count(*) - count(rejection_reason) AS valid_rows, count(rejection_reason) AS rejected_rows,
    count(*) FILTER (missing_lei) AS missing_lei,
    count(*) FILTER (invalid_action_taken) AS invalid_action_taken,
    count(*) FILTER (invalid_loan_amount) AS invalid_loan_amount
FROM sectioned
GROUP BY folder, section, item
