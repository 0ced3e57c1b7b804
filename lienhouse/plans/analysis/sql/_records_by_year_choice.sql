(SELECT scope_year::BIGINT AS scope_year, records.*
FROM (VALUES (0), (2023), (2024), (2025)) choices (scope_year)
JOIN loan_applications records ON scope_year IN (0, activity_year))
