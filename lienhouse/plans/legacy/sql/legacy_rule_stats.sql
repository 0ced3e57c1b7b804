WITH outcomes AS MATERIALIZED @strict_failures
SELECT name AS rule_name, count(*) FILTER (fails) AS failed_rows, count(*) AS total_rows,
    failed_rows / total_rows AS failure_rate
FROM (SELECT name, fails FROM outcomes
    UNION ALL SELECT 'any', bool_or(fails) FROM outcomes GROUP BY row_id)
GROUP BY name
