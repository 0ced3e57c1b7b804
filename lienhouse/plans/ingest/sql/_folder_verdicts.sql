(SELECT folder,
    CASE WHEN count(*) FILTER (NOT in_scope) > 0 THEN 'unsupported'
        WHEN count(file_year) = 0 THEN 'empty'
        WHEN count(DISTINCT file_year) < count(DISTINCT file_kind || file_year) THEN 'ambiguous'
        ELSE 'ok' END AS folder_verdict
FROM @named_files
GROUP BY folder)
