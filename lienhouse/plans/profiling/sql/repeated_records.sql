SELECT first_record_id, last_record_id, copies, activity_year, lei
FROM (
    SELECT * EXCLUDE (record_id, received_at), min(record_id) AS first_record_id,
        max(record_id) AS last_record_id, count(*) AS copies
    FROM loan_applications
    GROUP BY ALL)
WHERE copies > 1
