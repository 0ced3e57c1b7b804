SELECT file_id, folder, file_name,
    CASE WHEN file_kind = 'ignored' THEN 'ignored'
        WHEN folder_verdict <> 'ok' THEN folder_verdict
        WHEN NOT agrees THEN 'mislabelled'
        WHEN folder IN (SELECT folder FROM extract_files JOIN @file_findings USING (file_id)
            WHERE NOT agrees) THEN 'held_back'
        ELSE 'loaded' END AS status
FROM @named_files JOIN @folder_verdicts USING (folder) LEFT JOIN @file_findings USING (file_id)
