"""Export the metrics for all six report pages and every saved slicer selection in one job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lienhouse.errors import DataQualityError
from lienhouse.functions import labels
from lienhouse.functions.records import COUNTY
from lienhouse.functions.sql import alias_exprs, array, literal, in_list, struct
from lienhouse.operators.joins import union_all
from lienhouse.operators.measures import (
    DECISION_RATES,
    VOLUME_COUNTS,
    measure_select_exprs,
    pre_aggregate,
)
from lienhouse.operators.median import with_medians
from lienhouse.operators.parallel import run_concurrently, spread
from lienhouse.operators.ranking import top_per_group
from lienhouse.plans.lenders.directory import lender_labels
from lienhouse.plans.reports.selections import BITMASK_COLUMNS, Selections
from lienhouse.plans.reports.top_lenders import MIX_LENDER_LIMIT, SCORECARD_LENDER_LIMIT
from lienhouse.plans.reports.trends import YOY_EXPRESSIONS, compute_yoy_changes
from lienhouse.session import checkpoint
from lienhouse.sources.releases import Release

FIGURES_TABLE = "figures"
PAGES_TABLE = "pages"

FIELDS = {
    "year": "activity_year",
    "action": "action_taken",
    "lender": "lei",
    "state": labels.state_name("state_code"),
    "purpose": labels.purpose_label("loan_purpose"),
    "county": labels.county_label("state_code", COUNTY),
    "income": labels.income_band(labels.income_band_order("income")),
    "sex": labels.sex_label("applicant_sex"),
    "race": labels.race_label(),
}
# Visuals are named after their fields: `<category>` or `<category>_<series>`.
FIELD_PAIRS = (
    "year_state",
    "year_purpose",
    "state_purpose",
    "state_income",
    "income_purpose",
)
TOP_LENDER_BREAKDOWNS = ("top10_state", "top10_purpose")

# The visuals that each page shows.
PAGE_VISUALS = {
    "overview": ("cards", "action", "purpose", "county", "lender"),
    "approval_and_denial": ("cards", "action", "county", "income", "purpose", "sex"),
    "trends": ("cards", "year", "year_state", "year_purpose"),
    "states": ("cards", "state", "year_state", "state_purpose"),
    "lenders": ("cards", "top15", "top15_total", *TOP_LENDER_BREAKDOWNS),
    "borrowers": ("cards", "income", "state_income", "income_purpose", "race", "sex"),
}

_COUNTS = (*VOLUME_COUNTS, "originations", "approved_not_accepted", "denials")
_MEASURES = (*_COUNTS, *DECISION_RATES, "average_originated_amount")
_CELL_KEYS = ("selection_id", "visual", "category", "series")
_LENDER_BREAKDOWNS = ("lender_state", "lender_purpose")
# Yearly aggregates that ignore the selection's year filter, so cards can look up the prior year.
_ANY_YEAR = "any year"

# Records are pre-aggregated at four grains. Each visual uses the first that contains its fields.
_GRAINS = (
    ("year", "state", "purpose", "income"),
    ("action", "sex", "race"),
    ("county",),
    ("lender", "state", "purpose"),
)


def export_pages(
    records: DataFrame, lenders: DataFrame, selections_df: DataFrame, output: str
) -> DataFrame:
    """Export the saved selections, replacing the export in `output` only if validation passes.

    The release contains the `figures` table, which is returned, and the `pages` table, which
    holds the same rows exploded and partitioned by page.
    """
    release = Release.draft(records.sparkSession, output)
    metrics = release.write(
        FIGURES_TABLE, compute_page_metrics(records, lenders, Selections(selections_df))
    )
    run_concurrently(
        release.spark,
        lambda: check_top_lenders(metrics),
        lambda: release.write(
            PAGES_TABLE, _build_page_rows(metrics), partition_by=["page"]
        ),
    )
    release.publish()
    return metrics


def compute_page_metrics(
    records: DataFrame, lenders: DataFrame, selections: Selections
) -> DataFrame:
    """Return one row per selection, visual and cell. Columns that do not apply are null."""
    labelled = spread(records, "record_id").selectExpr(
        *alias_exprs(FIELDS), "action_taken", "loan_amount", "income AS reported_income"
    )
    tagged_records = selections.mark(labelled)
    cell_aggs, income_counts = run_concurrently(
        records.sparkSession,
        lambda: checkpoint(_aggregate_cells(tagged_records, selections)),
        lambda: checkpoint(_income_counts(tagged_records, selections)),
    )
    top_lenders = _top_lenders(cell_aggs)
    cells = union_all(
        _compute_card_and_state_metrics(cell_aggs, income_counts, selections),
        cell_aggs.filter(
            in_list(
                "visual",
                [*(field for field in FIELDS if field != "state"), *FIELD_PAIRS],
            )
        ),
        top_lenders,
        _selection_totals("top15_total", top_lenders, selections),
        _top_lender_breakdowns(cell_aggs, top_lenders),
    )

    is_lender = in_list("visual", ["lender", "top15", *TOP_LENDER_BREAKDOWNS])
    category_volume = (
        "sum(application_volume) OVER (PARTITION BY selection_id, visual, category)"
    )
    return cells.join(
        lender_labels(lenders), expr("category = lei"), "left"
    ).selectExpr(
        *_CELL_KEYS,
        f"IF({is_lender}, coalesce(lender_label, category), NULL) AS lender_label",
        "volume_rank",
        *measure_select_exprs(*_MEASURES, "median_income"),
        f"nvl2(series, try_divide(application_volume, {category_volume}), NULL) AS volume_share",
        "coalesce(total_records, 0) - expected_records AS record_variance",
        *YOY_EXPRESSIONS,
    )


def check_top_lenders(metrics: DataFrame) -> None:
    """Validate that the top 15 lenders sum to the total row and breakdowns sum to lender totals."""

    def signed_entry(account: str, lei: str, sign: int) -> str:
        return struct(account=account, lei=lei, side=str(sign))

    total_entry = signed_entry("'total'", "''", 1)
    breakdown_entries = (
        signed_entry(literal(visual), "category", 1) for visual in TOP_LENDER_BREAKDOWNS
    )
    entries_expr = f"""CASE
        WHEN visual = 'top15_total' THEN array({signed_entry("'total'", "''", -1)})
        WHEN visual <> 'top15' THEN array({signed_entry("visual", "category", -1)})
        WHEN volume_rank > {MIX_LENDER_LIMIT} THEN array({total_entry})
        ELSE {array([total_entry, *breakdown_entries])}
    END"""
    differences = (
        metrics.filter(
            in_list("visual", ["top15", "top15_total", *TOP_LENDER_BREAKDOWNS])
        )
        .selectExpr("selection_id", *_COUNTS, f"inline({entries_expr})")
        .groupBy("selection_id", "account", "lei")
        .agg(*(expr(f"sum(side * {column}) AS {column}") for column in _COUNTS))
    )
    if mismatches := differences.filter(
        " OR ".join(f"{column} <> 0" for column in _COUNTS)
    ).take(3):
        raise DataQualityError(
            f"The figures of the largest lenders do not add up: {mismatches}"
        )


def _aggregate_cells(tagged_records: DataFrame, selections: Selections) -> DataFrame:
    grains_expr = array(
        struct(
            grain=str(index),
            **{f: f"string({f if f in grain else 'NULL'})" for f in FIELDS},
        )
        for index, grain in enumerate(_GRAINS)
    )
    by_grain = tagged_records.selectExpr(
        *BITMASK_COLUMNS, "action_taken", "loan_amount", f"inline({grains_expr})"
    )

    def cell_struct(
        visual: str, fields: Sequence[str], bitmask: str = "selected"
    ) -> str:
        grain_index = next(
            index for index, grain in enumerate(_GRAINS) if set(fields) <= set(grain)
        )
        category, series, *_ = *fields, "string(NULL)", "string(NULL)"
        grain_bitmask = f"IF(grain = {grain_index}, {bitmask}, 0L)"
        return struct(
            visual=literal(visual), category=category, series=series, bits=grain_bitmask
        )

    cell_structs = [
        cell_struct("cards", []),
        cell_struct(_ANY_YEAR, ["year"], "selected_in_any_year"),
        *(
            cell_struct(visual, visual.split("_"))
            for visual in (*FIELDS, *FIELD_PAIRS, *_LENDER_BREAKDOWNS)
        ),
    ]
    grain_aggs = pre_aggregate(
        by_grain, [*BITMASK_COLUMNS, "grain", *FIELDS], _MEASURES
    )
    by_visual = grain_aggs.selectExpr("*", f"inline({array(cell_structs)})").filter(
        "bits <> 0"
    )
    return pre_aggregate(selections.deal(by_visual, "bits"), _CELL_KEYS, _MEASURES)


def _income_counts(tagged_records: DataFrame, selections: Selections) -> DataFrame:
    counts = pre_aggregate(
        tagged_records,
        [*BITMASK_COLUMNS, "state", "reported_income"],
        ["total_records"],
    )
    by_visual = selections.deal(counts).selectExpr(
        "*", "stack(2, 'cards', NULL, 'state', state) AS (visual, category)"
    )
    return pre_aggregate(
        by_visual, [*_CELL_KEYS[:3], "reported_income"], ["total_records"]
    )


def _compute_card_and_state_metrics(
    cell_aggs: DataFrame, income_counts: DataFrame, selections: Selections
) -> DataFrame:
    def get_yearly_aggs(visual: str) -> DataFrame:
        visual_aggs = cell_aggs.filter(cell_aggs["visual"] == visual)
        return visual_aggs.withColumn(
            "application_year", expr("try_cast(category AS BIGINT)")
        )

    latest_years = (
        get_yearly_aggs("year").groupBy("selection_id").agg(F.max("application_year"))
    )
    yoy_changes = compute_yoy_changes(
        get_yearly_aggs(_ANY_YEAR), ["selection_id"]
    ).join(
        latest_years.toDF("selection_id", "application_year"),
        ["selection_id", "application_year"],
    )
    cards = (
        _selection_totals("cards", cell_aggs.filter("visual = 'cards'"), selections)
        .join(selections.controls, "selection_id")
        .join(
            yoy_changes.select("selection_id", *YOY_EXPRESSIONS), "selection_id", "left"
        )
    )
    median_specs = {"median_income": ("reported_income", "total_records")}
    cards_and_states = union_all(cards, cell_aggs.filter("visual = 'state'"))
    return with_medians(cards_and_states, income_counts, _CELL_KEYS[:3], median_specs)


def _top_lenders(cell_aggs: DataFrame) -> DataFrame:
    active_lenders = cell_aggs.filter("visual = 'lender' AND application_volume > 0")
    order_by = "application_volume DESC, category"
    ranked = top_per_group(
        active_lenders,
        ["selection_id"],
        order_by,
        SCORECARD_LENDER_LIMIT,
        "volume_rank",
    )
    return ranked.withColumn("visual", lit("top15"))


def _top_lender_breakdowns(cell_aggs: DataFrame, top_lenders: DataFrame) -> DataFrame:
    # Safe to broadcast: ten lenders per selection, and the number of selections is capped.
    ranks = top_lenders.filter(f"volume_rank <= {MIX_LENDER_LIMIT}").hint("broadcast")
    return (
        cell_aggs.filter(in_list("visual", _LENDER_BREAKDOWNS))
        .join(
            ranks.select("selection_id", "category", "volume_rank"),
            ["selection_id", "category"],
        )
        .withColumn("visual", expr("replace(visual, 'lender', 'top10')"))
    )


def _selection_totals(
    visual: str, cell_aggs: DataFrame, selections: Selections
) -> DataFrame:
    """Return one total row per selection for `visual`, including selections with no records."""
    totals = pre_aggregate(
        union_all(cell_aggs, selections.controls), ["selection_id"], _MEASURES
    )
    return totals.withColumn("visual", lit(visual))


def _build_page_rows(metrics: DataFrame) -> DataFrame:
    page_exprs = (
        f"IF({in_list('visual', visuals)}, '{page}', NULL)"
        for page, visuals in PAGE_VISUALS.items()
    )
    action_code = "try_cast(category AS BIGINT)"
    return metrics.selectExpr(
        "*",
        f"IF(visual = 'action', {labels.action_label(action_code)}, NULL) AS action_label",
        f"IF(visual = 'action', {labels.short_action_label(action_code)}, NULL) AS short_action_label",
        f"explode(array_compact({array(page_exprs)})) AS page",
    )
