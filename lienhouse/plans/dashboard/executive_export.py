"""Precompute the executive response for every filter combination so it can be served by lookup."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import LOAN_PURPOSES, STATE_NAMES
from lienhouse.functions.labels import purpose_label
from lienhouse.functions.sql import array, decode, literal, struct
from lienhouse.operators.joins import union_all
from lienhouse.operators.measures import (
    DECISION_RATES,
    RATIOS,
    VOLUME_AND_RATES,
    measure_expr,
)
from lienhouse.plans.dashboard import documents, executive
from lienhouse.plans.dashboard.aggregates import Aggregates
from lienhouse.plans.dashboard.documents import json_fields
from lienhouse.plans.dashboard.executive import SCOPE_FILTERS, SCOPE_COLUMNS

EXECUTIVE_RESPONSES = "executive_responses"

DEFINITIONS = {
    "Application Volume": "All records except purchased loans (action 6).",
    "Credit Decisions": "Applications that were originated, approved or denied (actions 1-3).",
    "Origination Rate": "The share of credit decisions that became a loan (action 1).",
    "Denial Rate": "The share of credit decisions that were denials (action 3).",
    "Average Originated Loan Amount": "The mean amount of the loans that were made.",
    "Median Applicant Income": "The middle reported income, in thousands of dollars.",
}


class _Panel(NamedTuple):
    """Spec for an array in the response: source rows, per-scope sort column and item fields."""

    rows: DataFrame
    place: str
    item: dict[str, str]


def export_executive(
    aggregates: Aggregates, lenders: DataFrame, output: str
) -> DataFrame:
    """Publish one JSON document per scope and return the published table."""
    responses_df = executive_responses(aggregates, lenders)
    return documents.publish_documents(responses_df, output, EXECUTIVE_RESPONSES)


def executive_responses(aggregates: Aggregates, lenders: DataFrame) -> DataFrame:
    """Build `has_data`, the JSON `document` and the `response_key` for each of the 168 scopes."""
    panels = _build_panels(aggregates, lenders)
    item_dfs = (
        df.selectExpr(
            *SCOPE_COLUMNS,
            f"{struct(place=f'int({sort_column})', item=struct(**fields))} AS {name}",
        )
        for name, (df, sort_column, fields) in panels.items()
    )
    panels_df = (
        union_all(*item_dfs)
        .groupBy(*SCOPE_COLUMNS)
        .agg(
            *(
                expr(f"sort_array(collect_list({name})).item AS {name}")
                for name in panels
            )
        )
    )
    cube_df = aggregates.executive_metrics
    scopes_df = documents.with_refreshed_at(
        executive.get_scope_metrics(cube_df), cube_df
    )

    def build_kpi_struct(ratio: str) -> str:
        numerator, denominator = RATIOS[ratio]
        return struct(
            value=measure_expr(ratio), numerator=numerator, denominator=denominator
        )

    year, state, purpose = (
        f"nullif({f.name}, {literal(f.everything)})" for f in SCOPE_FILTERS
    )
    context_fields = json_fields(
        ["total_records", "credit_decisions", "purchased_loans"], "nvl({}, 0L)"
    )
    response_fields = {
        "hasData": "total_records IS NOT NULL",
        "filters": struct(year=year, state=state, loanPurpose=purpose),
        "options": struct(
            years=documents.YEAR_OPTIONS,
            states=documents.STATE_OPTIONS,
            loanPurposes=array(
                struct(value=literal(code), label=literal(label))
                for code, label in LOAN_PURPOSES.items()
            ),
        ),
        "kpis": struct(
            applicationVolume=struct(value="application_volume"),
            originationRate=build_kpi_struct("origination_rate"),
            denialRate=build_kpi_struct("denial_rate"),
            averageOriginatedLoanAmount=build_kpi_struct("average_originated_amount"),
            medianApplicantIncome=struct(value="median_income"),
        ),
        "context": struct(**context_fields, refreshedAt="refreshed_at"),
        **{name: f"coalesce({name}, array())" for name in panels},
        "definitions": array(
            struct(name=literal(name), definition=literal(text))
            for name, text in DEFINITIONS.items()
        ),
    }
    return scopes_df.join(panels_df, list(SCOPE_COLUMNS), "left").selectExpr(
        *SCOPE_COLUMNS,
        f"{response_fields['hasData']} AS has_data",
        documents.document(response_fields),
        f"{documents.response_key([year, state, purpose])} AS response_key",
    )


def _build_panels(aggregates: Aggregates, lenders: DataFrame) -> dict[str, _Panel]:
    base_grain_df = aggregates.executive_metrics.filter("rollup_level = 0")
    breakdowns_df = executive.compute_breakdowns(base_grain_df)
    volume_field = json_fields(["application_volume"])
    return {
        "trend": _Panel(
            breakdowns_df.filter("breakdown = 'year'"),
            "sort_order",
            {
                "year": "bigint(code)",
                **json_fields([*VOLUME_AND_RATES, "originations", "denials"]),
            },
        ),
        "outcomes": _Panel(
            executive.outcome_distribution(base_grain_df),
            "action_taken",
            {"code": "action_taken", "label": "action_label", "value": "record_count"},
        ),
        "loanPurposes": _Panel(
            breakdowns_df.filter("breakdown = 'purpose'"),
            "sort_order",
            {
                "code": "code",
                "label": purpose_label("code"),
                "value": "application_volume",
            },
        ),
        "states": _Panel(
            breakdowns_df.filter("breakdown = 'state'"),
            "sort_order",
            {
                "code": "code",
                "label": decode("code", STATE_NAMES, "code"),
                **volume_field,
                **json_fields(DECISION_RATES),
            },
        ),
        "topLenders": _Panel(
            executive.top_lenders(aggregates.lender_volume, lenders),
            "volume_rank",
            {"lei": "lei", "label": "lender_label", **volume_field},
        ),
        "topCounties": _Panel(
            executive.top_counties(aggregates.county_volume),
            "volume_rank",
            {
                "state": "state_code",
                "county": "county_code",
                "label": "county_label",
                **volume_field,
            },
        ),
    }
