CASE WHEN $arg IS NOT NULL THEN (row_number() OVER (PARTITION BY scope_year, market
    ORDER BY $arg DESC NULLS LAST, application_volume DESC, code))::INT END
