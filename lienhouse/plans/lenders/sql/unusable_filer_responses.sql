SELECT response_id, requested_year,
    CASE WHEN body IS NULL THEN 'no body'
        WHEN NOT json_valid(body) THEN 'not valid JSON'
        WHEN json_type(body, '$.institutions') IS DISTINCT FROM 'ARRAY' THEN 'no institutions list'
    END AS problem
FROM filer_responses
WHERE problem IS NOT NULL
