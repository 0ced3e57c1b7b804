WITH identifiers AS (SELECT DISTINCT @code(lei) AS identifier FROM lenders WHERE identifier <> ''),
kept AS (
    SELECT source_year, lei, lender_name FROM @filer_records
    WHERE source_year IS NOT NULL AND lei IN (FROM identifiers))
SELECT count(*) AS total_leis, count(*) FILTER (names = 1) AS matched_names,
    total_leis - matched_names AS unmatched_leis,
    (SELECT count(*) FROM kept) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept))
        AS duplicate_rows,
    count(*) FILTER (names = 0) AS blank_names,
    coalesce(100 * matched_names / nullif(total_leis, 0), 0) AS match_percentage
FROM identifiers LEFT JOIN @deciding_names USING (identifier)
