"""Row-level expressions for parsing cells, labelling codes and building record keys.

These functions take and return Spark SQL strings for use with `selectExpr`, `where` and `F.expr`.
Many are applied to all 99 fields of a record. A SQL string needs one JVM call per column, whereas
a tree of `Column` objects needs several calls per node.

Functions intended for whole records also avoid `nullif` and `BETWEEN`. Spark evaluates their
argument in a separate projection, which adds another copy of every wide row.
"""
