"""Recurring business analyses. Unlike the governed rates, their shares divide by all records."""
