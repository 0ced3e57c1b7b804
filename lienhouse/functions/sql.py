"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping


def quoted(column: str) -> str:
    """Quote and escape a column name, since file headers can contain arbitrary characters."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | int | None) -> str:
    """Format a SQL literal. Dollar signs are escaped because Spark expands `${...}` in SQL text."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def in_list(value: str, allowed: Iterable[str | int]) -> str:
    """Build an `IN` predicate over literals. Evaluates to null if `value` is null."""
    return f"{value} IN ({literals(allowed)})"


def decode(value: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a `CASE` that looks up `value` in `mapping`, falling back to the `default` expression."""
    branches = (
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in mapping.items()
    )
    return f"CASE {value} {' '.join(branches)} ELSE {default} END"


def concat_matching_names(conditions: Mapping[str, str], separator: str) -> str:
    """Concatenate the names of matching conditions in order; return an empty string if none match."""
    names = (
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in conditions.items()
    )
    return f"concat_ws({', '.join([literal(separator), *names])})"


def concat_matching_names_or_null(conditions: Mapping[str, str], separator: str) -> str:
    """Like `concat_matching_names`, but return null if no condition matches."""
    any_match = " OR ".join(
        [*(f"({predicate})" for predicate in conditions.values()), "false"]
    )
    return f"IF({any_match}, {concat_matching_names(conditions, separator)}, NULL)"


def struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(n)}, {value}' for n, value in fields.items())})"


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def unpivot_expr(values: Mapping[str, str], name_column: str, value_column: str) -> str:
    """Build a `selectExpr` argument that unpivots each row into one row per named value."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return f"stack({len(values)}, {pairs}) AS ({name_column}, {value_column})"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments that alias each expression to its column name."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def without_codegen(value: str) -> str:
    """Wrap `value` in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen fuses dozens of expressions into one method that is too large for the JVM
    to JIT-compile, so it runs interpreted. A standalone projection is split into small methods
    that can be compiled.
    """
    return f"transform(array({value}), same -> same)[0]"
