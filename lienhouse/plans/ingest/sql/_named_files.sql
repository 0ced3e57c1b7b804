(SELECT *,
    CASE WHEN regexp_full_match(lower(file_name), 'hmda_[0-9]{4}_multi_state\.csv') THEN 'multi_state'
        WHEN regexp_full_match(file_name, 'hmda_[0-9]{4}_[A-Za-z]{2}\.csv') THEN 'state'
        ELSE 'ignored' END AS file_kind,
    CASE WHEN file_kind <> 'ignored' THEN split_part(file_name, '_', 2)::INT END AS file_year,
    CASE WHEN file_kind = 'state' THEN upper(file_name[-6:-5]) END AS file_state,
    file_year BETWEEN 2023 AND 2025 AND (file_state IS NULL OR file_state IN @states) AS in_scope
FROM extract_files)
