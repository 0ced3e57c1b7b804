WITH areas AS (
    SELECT request_id, lender, list_filter([
        CASE WHEN county IS NOT NULL THEN ['county', county, @county_name(state)] END,
        CASE WHEN state IS NOT NULL THEN ['state', state, @state_name(state)] END,
        ['national', 'US', 'United States']], lambda area: area IS NOT NULL) AS area
    FROM @geographic_requests
    WHERE state IS NOT NULL OR county IS NULL)
SELECT request_id, area[1][1] AS scope_level, area[1][2] AS scope_code, area[1][3] AS scope_name,
    area[2][1] AS parent_level, area[2][2] AS parent_code, area[2][3] AS parent_name,
    CASE WHEN trim(lender_name, ' ') <> '' THEN trim(lender_name, ' ') ELSE lei END AS lender_label
FROM areas LEFT JOIN lenders ON lei = lender
