"""Build and validate a star schema of five dimensions and one fact table from cleaned records."""
