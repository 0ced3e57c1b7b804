SELECT column_name, column_no,
    CASE WHEN count(cell) = 0 OR count(cell) > count(value) THEN 'string'
        WHEN bool_and(value = floor(value)) THEN 'integer' ELSE 'numeric' END AS inferred_type,
    CASE WHEN regexp_matches(column_name,
            '_(amount|value|ratio|rate|percent|score|income|price|fee|cost|limit|pct)') THEN 'numeric'
        WHEN regexp_matches(column_name, '_(year|date)') THEN 'integer'
        WHEN regexp_matches(column_name, '_(flag|type|code|status|indicator)') THEN 'integer (coded)'
        ELSE 'string' END AS guessed_type,
    'Field: ' || column_name AS description
FROM @record_fields
LEFT JOIN (SELECT *, @number(cell) AS value FROM @raw_cells WHERE cell NOT IN ('', 'NA'))
    USING (column_name)
GROUP BY column_name, column_no
