SELECT lei_key, lei,
    CASE WHEN names IS NULL THEN 'unmatched' WHEN names = 0 THEN 'blank_name'
        WHEN names = 1 THEN 'matched' ELSE 'duplicate_name_conflict' END AS status,
    source_year, CASE WHEN names = 1 THEN name END AS chosen_name,
    CASE WHEN names = 1 AND lei = identifier THEN name ELSE lender_name END AS lender_name
FROM lenders LEFT JOIN @deciding_names ON identifier = @code(lei)
