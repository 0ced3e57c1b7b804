"""Load the reference SQL that tests use to verify query results.

A query's reference SQL is in `sql/<name>.sql` next to its module, written in DuckDB's dialect
against the input tables. `@name` and `@name(argument)` expand to a snippet defined below or in a
`sql/_<name>.sql` file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# `$arg` is the placeholder for the snippet's argument.
SNIPPETS = {
    "strip": r"regexp_replace($arg, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')",
    "code": "upper(@strip($arg))",
    "is_missing": """coalesce($arg IN ('', 'NA', 'N/A', 'n/a', 'Exempt', 'nan', 'NaN', '-nan',
        '-NaN', '<NA>', 'NULL', 'null', 'None', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND',
        '1.#QNAN', '-1.#QNAN'), true)""",
    "number": r"""(CASE
        WHEN regexp_full_match($arg, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim($arg) AS DOUBLE))
        THEN try_cast(trim($arg) AS DOUBLE) END)""",
    "whole": """(CASE WHEN @number($arg) = floor(@number($arg))
        THEN try_cast(try_cast(trim($arg) AS DECIMAL(38, 0)) AS BIGINT) END)""",
    "county": "coalesce(county_code, census_tract[1:5], 'UNKNOWN')",
    "states": "('CA', 'FL', 'IL', 'NY', 'TX')",
    "state_name": """(CASE $arg WHEN 'CA' THEN 'California' WHEN 'FL' THEN 'Florida'
        WHEN 'IL' THEN 'Illinois' WHEN 'NY' THEN 'New York' WHEN 'TX' THEN 'Texas'
        ELSE $arg END)""",
    "utc_day": "make_timestamp(epoch_us($arg))::DATE",
    "action": "count(*) FILTER (action_taken = $arg)",
    "volume": "count(*) FILTER (action_taken <> 6)",
    "decisions": "count(*) FILTER (action_taken IN (1, 2, 3))",
    "decision_share": "(@action($arg) / nullif(@decisions, 0))",
    "counts": """count(action_taken) AS total_records, @volume AS application_volume,
        @decisions AS credit_decisions, @action(1) AS originations, @action(3) AS denials""",
    "outcome_counts": """@action(1) AS originations, @action(2) AS approved_not_accepted,
        @action(3) AS denials, @action(4) AS withdrawals, @action(5) AS incomplete,
        @action(6) AS purchased_loans, @action(7) AS preapproval_denied,
        @action(8) AS preapproval_approved_not_accepted""",
    "volumes": "@volume AS application_volume, @decisions AS credit_decisions",
    "rates": "@decision_share(1) AS origination_rate, @decision_share(3) AS denial_rate",
    "mean_originated": "avg(loan_amount) FILTER (action_taken = 1) AS average_originated_amount",
    "amounts": """sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS average_loan_amount,
        sum(income) AS total_income, avg(income) AS average_income""",
}

_SNIPPET_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def plain_sql(query: Callable) -> str | None:
    """Return a query's reference SQL as a single SELECT, or None if it has no fixed result."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return _expand(path.read_text(encoding="utf-8")) if path.exists() else None


def _expand(sql: str) -> str:
    return _SNIPPET_PATTERN.sub(
        lambda match: _expand(_snippet(match[1]).replace("$arg", match[2] or "")), sql
    )


def _snippet(name: str) -> str:
    if name in SNIPPETS:
        return SNIPPETS[name]
    (path,) = Path(__file__).parent.rglob(f"sql/_{name}.sql")
    return path.read_text(encoding="utf-8")
