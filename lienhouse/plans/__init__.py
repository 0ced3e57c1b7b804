"""Batch jobs and queries, organized into one package per subject area.

Modules in each package take DataFrames or a job's input and output paths. The `queries` module
runs them on a directory of input tables, and the `sql` directory holds their reference SQL.
"""
