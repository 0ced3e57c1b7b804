WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT lei, lender_name FROM @filer_records WHERE lei <> ''),
reached (lei, relative) AS (
    SELECT lei, lei FROM held
    UNION
    SELECT reached.lei, namesake.lei
    FROM reached JOIN held ON held.lei = relative
    JOIN held namesake ON namesake.lender_name = held.lender_name)
SELECT reached.lei, min(relative) AS family_lei, count(DISTINCT relative) AS family_size,
    count(DISTINCT lender_name) AS family_names
FROM reached JOIN held ON held.lei = relative
GROUP BY reached.lei
