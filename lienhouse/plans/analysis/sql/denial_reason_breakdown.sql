WITH denied AS (
    SELECT activity_year, loan_purpose, denial_reason_1,
        list_distinct([*COLUMNS('denial_reason_.')]) AS reasons,
        count(*) OVER (PARTITION BY activity_year, loan_purpose) AS denials
    FROM loan_applications
    WHERE action_taken = 3)
SELECT activity_year, loan_purpose, reason_code, count(*) AS citing_denials,
    count(*) FILTER (denial_reason_1 = reason_code) AS first_slot_denials,
    count(*) / min(denials) AS share_of_denials
FROM (SELECT *, unnest(reasons) AS reason_code FROM denied)
WHERE regexp_full_match(reason_code, '[1-9]')
GROUP BY 1, 2, 3
