(SELECT column_name, (row_number() OVER ())::INT AS column_no
FROM (DESCRIBE SELECT * EXCLUDE (row_id, file_id) FROM extract_rows))
