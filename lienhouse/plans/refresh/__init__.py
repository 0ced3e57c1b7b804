"""End-to-end pipeline from the landing folder to the dashboard aggregates."""
