(SELECT column_name, cell
FROM extract_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_id)))))
