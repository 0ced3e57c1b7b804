"""Stricter legacy ingest with name-based column types, code lookups and 19 validation rules."""
