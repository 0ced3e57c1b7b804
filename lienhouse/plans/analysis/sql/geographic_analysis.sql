SELECT * FROM @record_places
