(SELECT column_name, CASE WHEN cell = 'Exempt' OR NOT @is_missing(cell) THEN cell END AS field_value
FROM @raw_cells)
