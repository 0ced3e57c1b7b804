(SELECT *
FROM @named_files JOIN @judged_rows USING (file_id) JOIN @folder_verdicts USING (folder)
WHERE file_kind <> 'ignored' AND folder_verdict = 'ok' AND folder NOT IN (
    SELECT folder FROM extract_files JOIN @file_findings USING (file_id) WHERE NOT agrees))
