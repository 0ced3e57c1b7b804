"""Aggregate tables and queries for the executive dashboard and the geographic explorer.

Functions that read aggregate rows accept either the output of `add_aggregate_keys` or a published
aggregate with the required keys, and compute results for all filter scopes or requests at once.
"""
