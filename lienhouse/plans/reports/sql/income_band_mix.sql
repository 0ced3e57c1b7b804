WITH applications AS (SELECT *, @income_band AS band FROM loan_applications WHERE action_taken <> 6)
SELECT 'state' AS segment_kind, state_code AS segment_code, band AS income_band,
    count(*) AS application_volume,
    count(*) / sum(count(*)) OVER (PARTITION BY state_code) AS volume_share
FROM applications
GROUP BY state_code, band
UNION ALL
SELECT 'purpose', loan_purpose, band, count(*), count(*) / sum(count(*)) OVER (PARTITION BY band)
FROM applications
GROUP BY loan_purpose, band
