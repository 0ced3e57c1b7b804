SELECT lei,
    coalesce(stored.lei_key, (SELECT coalesce(max(lei_key), 0) FROM lenders)
        + row_number() OVER (PARTITION BY stored.lei_key ORDER BY lei)) AS lei_key,
    stored.lei_key AS previous_key, lender_name, stored.lei_key IS NULL AS is_new,
    coalesce(records, 0) AS record_count
FROM lenders stored
FULL JOIN (SELECT lei, count(*) AS records FROM loan_applications GROUP BY lei) USING (lei)
