SELECT file_id, folder, file_name, file_kind, file_year, file_state, in_scope, folder_verdict
FROM @named_files JOIN @folder_verdicts USING (folder)
