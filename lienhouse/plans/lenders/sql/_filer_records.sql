(SELECT response_id, item_no::INT AS item_no, coalesce(@code(identifier), '') AS lei,
    nullif(regexp_replace(@strip(name), '[\t-\r\x{85}\pZ]+', ' ', 'g'), '') AS lender_name,
    CASE WHEN year IS NULL THEN requested_year
        WHEN regexp_full_match(year, '-?[0-9]+|"[0-9]+"') THEN try_cast(trim(year, '"') AS INT)
    END AS source_year
FROM (
    SELECT *,
        coalesce(nullif(item ->> 'lei', ''), nullif(item ->> 'LEI', ''),
            nullif(item ->> 'institutionId', '')) AS identifier,
        coalesce(nullif(item ->> 'name', ''), nullif(item ->> 'institutionName', '')) AS name,
        CASE WHEN (item ->> 'period') <> '' THEN (item -> 'period')::VARCHAR
            WHEN (item ->> 'year') <> '' THEN (item -> 'year')::VARCHAR END AS year
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM (
            SELECT response_id, requested_year,
                json_extract(CASE WHEN json_valid(body) THEN body END, '$.institutions[*]') AS items
            FROM filer_responses))
    WHERE json_type(item) = 'OBJECT'))
