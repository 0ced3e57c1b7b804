-- New keys are those that the lenders get when all records arrive in one batch.
SELECT lei,
    coalesce(stored.lei_key, (SELECT coalesce(max(lei_key), 0) FROM lenders)
        + row_number() OVER (PARTITION BY stored.lei_key ORDER BY lei)) AS lei_key,
    stored.lei_key AS previous_key, lender_name, stored.lei_key IS NULL AS is_new,
    count(*) AS fact_count, min(received_at) AS first_received_at
FROM loan_applications LEFT JOIN lenders stored USING (lei)
GROUP BY lei, stored.lei_key, lender_name
