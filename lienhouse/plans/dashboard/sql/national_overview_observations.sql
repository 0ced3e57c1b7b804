SELECT * RENAME (market AS scope_lei) FROM @market_overview(state)
