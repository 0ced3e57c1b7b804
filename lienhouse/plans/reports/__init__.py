"""Governed reporting: predefined report tables and ad hoc visuals over the star schema."""
