SELECT * RENAME (market AS state_code, code AS county_code) FROM @map_ranking(county)
