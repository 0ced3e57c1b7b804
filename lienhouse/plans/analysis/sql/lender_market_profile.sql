WITH applications AS (
    SELECT activity_year, lei, state_code, @county AS county
    FROM loan_applications WHERE action_taken <> 6),
active AS (SELECT activity_year, lei, count(*) AS application_volume FROM applications GROUP BY ALL),
served AS (
    SELECT activity_year, lei, state_code, county, count(*) AS volume,
        sum(count(*)) OVER market AS market_volume, count(*) = max(count(*)) OVER market AS leads
    FROM applications
    WHERE state_code IS NOT NULL AND county <> 'UNKNOWN'
    GROUP BY activity_year, lei, state_code, county
    WINDOW market AS (PARTITION BY activity_year, state_code, county))
SELECT activity_year, lei, application_volume, count(volume) AS markets_served,
    count(*) FILTER (leads) AS markets_led,
    CASE WHEN was_active THEN count(volume) - count(was_served) END AS markets_entered,
    sum(volume) / sum(market_volume) AS footprint_share,
    first(state_code ORDER BY volume DESC, state_code, county) AS main_state,
    first(county ORDER BY volume DESC, state_code, county) AS main_county,
    first(volume / market_volume ORDER BY volume DESC, state_code, county) AS main_market_share
FROM active
LEFT JOIN served USING (activity_year, lei)
LEFT JOIN (SELECT activity_year + 1 AS activity_year, lei, true AS was_active FROM active)
    USING (activity_year, lei)
LEFT JOIN (SELECT activity_year + 1 AS activity_year, lei, state_code, county, true AS was_served
    FROM served) USING (activity_year, lei, state_code, county)
GROUP BY activity_year, lei, application_volume, was_active
