"""The years, states and public code lists that the reports cover."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from lienhouse.errors import InvalidInputError

YEARS = (2023, 2024, 2025)

# Names and FIPS codes of the covered states, keyed by postal code.
STATE_NAMES = {
    "CA": "California",
    "FL": "Florida",
    "IL": "Illinois",
    "NY": "New York",
    "TX": "Texas",
}
STATE_FIPS = {"CA": "06", "FL": "12", "IL": "17", "NY": "36", "TX": "48"}
STATES = tuple(STATE_NAMES)


class Coverage(NamedTuple):
    """The years and states accepted by an ingest job."""

    years: Sequence[int] = YEARS
    states: Sequence[str] = STATES

    @classmethod
    def of(cls, years: Iterable[int], states: Iterable[str]) -> "Coverage":
        """Build a validated `Coverage` from years and state codes, normalizing order and case."""
        coverage = cls(
            tuple(sorted(set(years))), tuple(sorted({s.upper() for s in states}))
        )
        if not all(coverage) or not all(
            re.fullmatch("[A-Z]{2}", s) for s in coverage.states
        ):
            raise InvalidInputError(
                f"Name at least one year, and states by two letters: {coverage}"
            )
        return coverage


DEFAULT_COVERAGE = Coverage()

# Labels keyed by `loan_purpose` code.
LOAN_PURPOSES = {
    "1": "Home purchase",
    "2": "Home improvement",
    "31": "Refinancing",
    "32": "Cash-out refinancing",
    "4": "Other purpose",
    "5": "Not applicable",
}


class Outcome(NamedTuple):
    """An application outcome, with its count measure and display labels."""

    measure: str
    label: str
    short_label: str


# Outcomes keyed by `action_taken` code.
OUTCOMES = {
    1: Outcome("originations", "Loan originated", "Originated"),
    2: Outcome(
        "approved_not_accepted", "Approved, not accepted", "Approved not accepted"
    ),
    3: Outcome("denials", "Denied", "Denied"),
    4: Outcome("withdrawals", "Withdrawn", "Withdrawn"),
    5: Outcome("incomplete", "Closed for incompleteness", "Incomplete"),
    6: Outcome("purchased_loans", "Purchased loan", "Purchased"),
    7: Outcome("preapproval_denied", "Preapproval denied", "Preapproval denied"),
    8: Outcome(
        "preapproval_approved_not_accepted",
        "Preapproval approved, not accepted",
        "Preapproval approved",
    ),
}

# Sentinel values for rolled-up key columns and unreported locations.
ALL_YEARS = 0
ALL = "ALL"
UNKNOWN = "UNKNOWN"
