"""The governed measures, defined once for every report, view and dashboard table.

A measure is a sum, a ratio of two sums or a median. Rates are always computed from summed
numerators and denominators, never averaged, so `summarize` returns the same sums and ratios from
raw records as from any finer-grained aggregate. Income is in thousands of dollars throughout.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienhouse.domain import OUTCOMES
from lienhouse.functions.sql import alias_exprs
from lienhouse.operators.median import with_medians

# The predicate for each count. Purchased loans (6) count as records but not as applications.
COUNTS = {
    "total_records": "true",
    "application_volume": "action_taken <> 6",
    "credit_decisions": "action_taken IN (1, 2, 3)",
    **{outcome.measure: f"action_taken = {code}" for code, outcome in OUTCOMES.items()},
    "originated_loan_amount_count": "action_taken = 1 AND loan_amount IS NOT NULL",
    "loan_amount_count": "loan_amount IS NOT NULL",
    "income_count": "income IS NOT NULL",
}
# The per-record expression summed for each amount.
AMOUNTS = {
    "originated_loan_amount_sum": "IF(action_taken = 1, loan_amount, NULL)",
    "total_loan_amount": "loan_amount",
    "total_income": "income",
}
# Numerator and denominator; a ratio is null where its denominator is 0.
RATIOS = {
    "origination_rate": ("originations", "credit_decisions"),
    "denial_rate": ("denials", "credit_decisions"),
    "withdrawal_rate": ("withdrawals", "application_volume"),
    "incomplete_rate": ("incomplete", "application_volume"),
    "average_originated_amount": (
        "originated_loan_amount_sum",
        "originated_loan_amount_count",
    ),
    "average_loan_amount": ("total_loan_amount", "loan_amount_count"),
    "average_income": ("total_income", "income_count"),
}
# The source column for each exact median.
MEDIANS = {"median_loan_amount": "loan_amount", "median_income": "income"}
MEASURES = (*COUNTS, *AMOUNTS, *RATIOS, *MEDIANS)

IS_APPLICATION = COUNTS["application_volume"]
IS_CREDIT_DECISION = COUNTS["credit_decisions"]

VOLUME_COUNTS = ("total_records", "application_volume", "credit_decisions")
OUTCOME_COUNTS = tuple(outcome.measure for outcome in OUTCOMES.values())
DECISION_COUNTS = (*VOLUME_COUNTS, "originations", "denials")
DECISION_RATES = ("origination_rate", "denial_rate")
VOLUME_AND_RATES = ("application_volume", "credit_decisions", *DECISION_RATES)

# Grouping keys: column names, or a mapping of output names to SQL expressions.
Keys = Sequence[str] | Mapping[str, str]


def summarize(df: DataFrame, group_by: Keys, measures: Sequence[str]) -> DataFrame:
    """Compute `measures` per group from raw records or, except for medians, pre-aggregated sums."""
    keys = list(group_by)
    totals = pre_aggregate(df, group_by, measures)
    if medians := _median_specs(measures):
        totals = with_medians(
            totals, _value_counts(df, group_by, medians), keys, medians
        )
    return totals.selectExpr(*keys, *measure_select_exprs(*measures))


def roll_up(
    df: DataFrame,
    grain: Keys,
    expand: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute `measures` like `summarize`, but for overlapping groups such as cube cells.

    `expand` replicates a row for each group it belongs to. It receives sums pre-aggregated to
    `grain`, so raw records are never replicated.
    """
    totals = pre_aggregate(
        expand(pre_aggregate(df, grain, measures)), group_by, measures
    )
    if medians := _median_specs(measures):
        totals = with_medians(
            totals, expand(_value_counts(df, grain, medians)), group_by, medians
        )
    return totals.selectExpr(*group_by, *measure_select_exprs(*measures))


def pre_aggregate(df: DataFrame, group_by: Keys, measures: Sequence[str]) -> DataFrame:
    """Compute the per-group sums needed to derive non-median `measures` at any coarser grain."""
    sums = sum_input_exprs(measures, df.columns) or sum_input_exprs(
        ["total_records"], df.columns
    )
    return df.groupBy(*map(F.expr, alias_exprs(_key_expressions(group_by)))).agg(
        *(F.expr(f"sum({expr}) AS {sum_name}") for sum_name, expr in sums.items())
    )


def sum_input_exprs(
    measures: Sequence[str], columns: Collection[str] = ()
) -> dict[str, str]:
    """Map each sum required by `measures` to its per-row SQL, given the input `columns`."""
    return {
        sum_name: _sum_input_expr(sum_name, columns)
        for sum_name in _required_sums(measures)
    }


def measure_select_exprs(*measures: str) -> list[str]:
    """Return `selectExpr` arguments that compute `measures` from aggregated sums."""
    return alias_exprs({name: measure_expr(name) for name in measures})


def measure_expr(name: str) -> str:
    """Return the SQL that computes a measure from aggregated sums. Null counts become 0."""
    if name in RATIOS:
        return f"try_divide({', '.join(RATIOS[name])})"
    return f"coalesce({name}, 0L)" if name in COUNTS else name


def _key_expressions(group_by: Keys) -> Mapping[str, str]:
    return (
        group_by if isinstance(group_by, Mapping) else {name: name for name in group_by}
    )


def _required_sums(measures: Sequence[str]) -> list[str]:
    return [
        sum_name
        for name in measures
        if name not in MEDIANS
        for sum_name in RATIOS.get(name, [name])
    ]


def _median_specs(measures: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {
        name: (MEDIANS[name], "total_records") for name in measures if name in MEDIANS
    }


def _value_counts(df: DataFrame, group_by: Keys, medians: Collection[str]) -> DataFrame:
    """Count values per group for each field separately, as pairs have far higher cardinality."""
    fields = [MEDIANS[name] for name in medians]
    stack_args = (
        field if field == active else "NULL" for active in fields for field in fields
    )
    stack_expr = (
        f"stack({len(fields)}, {', '.join(stack_args)}) AS ({', '.join(fields)})"
    )
    stacked = df.selectExpr(
        *alias_exprs(_key_expressions(group_by)),
        *([stack_expr] if fields[1:] else fields),
    )
    return pre_aggregate(stacked, [*group_by, *fields], ["total_records"])


def _sum_input_expr(sum_name: str, columns: Collection[str]) -> str:
    if sum_name in columns:
        return sum_name
    return (
        f"IF({COUNTS[sum_name]}, 1L, 0L)" if sum_name in COUNTS else AMOUNTS[sum_name]
    )
