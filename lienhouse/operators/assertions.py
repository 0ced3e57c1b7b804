"""Lazy assertions that are embedded in a query plan and fail the query when violated."""

from pyspark.sql import DataFrame

from lienhouse.functions.sql import literal


def assert_rows(df: DataFrame, condition: str, message: str) -> DataFrame:
    """Return `df` with a check that fails actions with `message` unless all rows meet `condition`.

    The condition is a SQL expression and may use window functions. It adds no extra data scan.
    """
    checked = df.selectExpr("*", f"{condition} AS _holds")
    # Use `explode`: the optimizer would prune a plain column and merge a filter with the caller's.
    assertion = f"explode(array(assert_true(_holds, {literal(message)}))) AS _asserted"
    return checked.selectExpr("*", assertion).drop("_holds", "_asserted")
