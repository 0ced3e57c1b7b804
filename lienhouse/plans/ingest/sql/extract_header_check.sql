WITH required AS (
    SELECT column_name AS name FROM @record_fields WHERE column_name <> 'applicant_race_observed'),
written AS (
    SELECT file_id, unnest(names) AS raw, generate_subscripts(names, 1) AS place
    FROM (SELECT file_id, string_split(header_line, ',') AS names
        FROM extract_files WHERE header_line <> '')),
names AS (
    SELECT *, regexp_replace(lower(@strip(raw)), '[- ]', '_', 'g') AS name,
        trim(regexp_replace(lower(raw), '[\t-\r\x{85}\pZ_-]+', '_', 'g'), '_') AS legacy_name
    FROM written)
SELECT * EXCLUDE (repeats, same_as_first, legacy_header),
    missing_columns = '' AND repeats = 0 AS loadable, same_as_first, legacy_header
FROM (
    SELECT f.file_id,
        (SELECT count(*) FROM names WHERE file_id = f.file_id)::INT AS column_count,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM required
            WHERE name NOT IN (SELECT name FROM names WHERE file_id = f.file_id)) AS missing_columns,
        (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM (
            SELECT name FROM names WHERE file_id = f.file_id GROUP BY name HAVING count(*) > 1)
        ) AS duplicate_columns,
        (SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') FROM names
            WHERE file_id = f.file_id AND name NOT IN (FROM required)) AS extra_columns,
        (SELECT count(*) - count(DISTINCT name) FROM names WHERE file_id = f.file_id) AS repeats,
        header_line IS NOT DISTINCT FROM (SELECT header_line FROM extract_files
            WHERE folder = f.folder ORDER BY file_name, file_id LIMIT 1) AS same_as_first,
        (SELECT coalesce(string_agg(legacy_name, ',' ORDER BY place), '') FROM names
            WHERE file_id = f.file_id) AS legacy_header
    FROM extract_files f)
