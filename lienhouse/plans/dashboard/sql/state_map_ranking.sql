SELECT * RENAME (market AS scope_lei, code AS state_code) FROM @map_ranking(state)
