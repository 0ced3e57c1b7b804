"""Data profiling for extracts: column statistics, candidate keys and duplicate records."""
