SELECT row_id, NOT bool_or(fails) AS is_valid,
    string_agg(name, '; ' ORDER BY place) FILTER (fails) AS rejection_reason
FROM @strict_failures
GROUP BY row_id
