(SELECT lei AS identifier, source_year, count(DISTINCT lender_name) AS names,
    min(lender_name) AS name
FROM @filer_records
WHERE source_year BETWEEN 2023 AND 2025 AND lei <> ''
GROUP BY lei, source_year
QUALIFY source_year = max(source_year) OVER (PARTITION BY lei))
