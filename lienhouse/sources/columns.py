"""Validate source columns and conform them to the schema a job requires."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import alias_exprs, quoted


def normal_column_name(name: str) -> str:
    """Trim and lowercase a column name, replacing hyphens and spaces with underscores."""
    return re.sub("[- ]", "_", name.strip().lower())


def require_columns(
    source_name: str,
    columns: Sequence[str],
    required: Iterable[str] = (),
    *,
    exactly: bool = False,
) -> None:
    """Refuse `source` for repeated or missing columns and, if `exactly`, for further ones."""
    violations = {
        "duplicate": {name for name, count in Counter(columns).items() if count > 1},
        "missing": set(required) - set(columns),
        "unexpected": set(columns) - set(required) if exactly else set(),
    }
    errors = [
        f"{kind} columns {sorted(names)}" for kind, names in violations.items() if names
    ]
    if errors:
        raise InvalidInputError(f"{source_name} has {' and '.join(errors)}")


def conform_to_schema(
    source_name: str, df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Normalize column names, reject duplicate or missing columns, and cast to `column_types`."""
    names = [normal_column_name(column) for column in df.columns]
    require_columns(source_name, names, column_types)
    target_dtypes = [
        (name, column_types.get(name, source_type))
        for name, (_, source_type) in zip(names, df.dtypes, strict=True)
    ]
    if target_dtypes == df.dtypes:
        return df
    casts = {
        name: f"CAST({quoted(name)} AS {sql_type})" for name, sql_type in target_dtypes
    }
    return df.toDF(*names).selectExpr(*alias_exprs(casts))
