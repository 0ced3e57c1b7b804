WITH searches AS (
    SELECT DISTINCT request_id, lower(coalesce(@strip(search_text), '')) AS text
    FROM dashboard_requests
    WHERE endpoint = 'lenders' AND length(text) <= 80),
candidates AS (
    SELECT lei, coalesce(lender_name, '') AS name, @volume AS application_volume
    FROM lenders JOIN loan_applications USING (lei)
    GROUP BY 1, 2),
matches AS (
    SELECT *, CASE WHEN lower(lei) = text THEN 0 WHEN lower(name) = text THEN 1
        WHEN lower(name) LIKE text || '%' THEN 2 ELSE 3 END AS match_class
    FROM searches JOIN candidates
        ON lower(lei) LIKE '%' || text || '%' OR lower(name) LIKE '%' || text || '%')
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id
        ORDER BY match_class, application_volume DESC, lei))::INT AS result_rank,
    lei, coalesce(nullif(trim(name, ' '), ''), lei) AS lender_label, match_class, application_volume
FROM matches
QUALIFY result_rank <= 20
