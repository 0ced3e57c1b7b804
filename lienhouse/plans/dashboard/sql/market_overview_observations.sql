SELECT * RENAME (market AS state_code) FROM @market_overview(county)
