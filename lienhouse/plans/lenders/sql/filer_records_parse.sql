SELECT * FROM @filer_records
