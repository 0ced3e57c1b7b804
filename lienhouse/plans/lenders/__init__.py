"""Lender reference data: official names, display labels and families linked by shared names."""
