"""Ingest delivered CSV extracts and split them into clean and rejected rows."""
