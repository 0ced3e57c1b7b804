"""SQL expressions for parsing raw cell values: null markers, whitespace and numbers."""

from collections.abc import Iterable

from lienhouse.functions.sql import literal, in_list

# Strings treated as null. Matched exactly, before any trimming.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "Exempt",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "NULL",
    "null",
    "None",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts also accept `1d`, `inf` and hexadecimal, so validate the format before casting.
_NUMBER_PATTERN = (
    r"r'\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)
_PLAIN_INTEGER_PATTERN = r"r'\A *+[+-]?[0-9]++(?:\.0*+)? *+\z'"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def normalize_code(text: str) -> str:
    """Trim and uppercase an identifier or state code for comparison."""
    return f"upper({strip(text)})"


def normal_name(text: str) -> str:
    """Trim a name and collapse whitespace to single spaces; return null if it is blank."""
    return rf"nullif(trim(regexp_replace({text}, r'\p{{IsWhite_Space}}+', ' ')), '')"


def unless_missing(text: str, marks: Iterable[str] = NULL_MARKERS) -> str:
    """Return `text`, or null if it matches one of the null markers in `marks`."""
    return f"IF({in_list(text, marks)}, NULL, {text})"


def cell_value(column: str) -> str:
    """Apply `unless_missing` to a column. Most values are one-digit codes, which skip the lookup."""
    return f"IF(octet_length({column}) = 1, {column}, {unless_missing(column)})"


def number(text: str) -> str:
    """Parse `text` in decimal or scientific notation as a finite double; return null if invalid."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {_NUMBER_PATTERN} AND abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"


def whole_number(text: str) -> str:
    """Parse `text` (`2024`, `2024.0`, `2.024E3`) as a 64-bit integer; return null if invalid.

    Plain integers are cast directly, since casting through a double loses precision on large values.
    """
    return f"""CASE
        WHEN {text} RLIKE {_PLAIN_INTEGER_PATTERN}
            THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
        WHEN {text} RLIKE {_NUMBER_PATTERN} AND try_cast({text} AS DOUBLE) % 1 = 0
            THEN try_cast(try_cast({text} AS DOUBLE) AS BIGINT)
    END"""


def try_parse_number(text: str, sql_type: str) -> str:
    """Parse `text` as a double or an integer type; return null if invalid or out of range."""
    if sql_type == "double":
        return number(text)
    return f"try_cast({whole_number(text)} AS {sql_type})"
