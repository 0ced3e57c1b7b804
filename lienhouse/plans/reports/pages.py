"""Visual definitions for the six standard report pages, and the job that writes their data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lienhouse.operators.measures import DECISION_RATES, VOLUME_AND_RATES
from lienhouse.operators.parallel import map_concurrently
from lienhouse.plans.reports.scorecards import DENIAL_MEASURES, SCORECARD_MEASURES
from lienhouse.plans.reports.top_lenders import (
    LENDER_MEASURES,
    MIX_LENDER_LIMIT,
    SCORECARD_LENDER_LIMIT,
)
from lienhouse.plans.reports.trends import YOY_EXPRESSIONS
from lienhouse.plans.reports.visuals import Report, Slicers, Visual
from lienhouse.plans.warehouse.star import Star
from lienhouse.sources.releases import Release

_VOLUME_MEASURES = ("application_volume",)
_LENDER_COLUMNS = ("lender_rank", "lei", "lender_label")

PAGES = {
    "overview": {
        "cards": Visual(SCORECARD_MEASURES),
        "outcomes": Visual(["total_records"], ["action_label"]),
        "purposes": Visual(_VOLUME_MEASURES, ["purpose_label"]),
        "counties": Visual(_VOLUME_MEASURES, ["county_label"]),
        "lenders": Visual(_VOLUME_MEASURES, ["lender_label"]),
    },
    "decisions": {
        "cards": Visual(
            [
                "originations",
                "approved_not_accepted",
                "denials",
                "credit_decisions",
                *DECISION_RATES,
            ]
        ),
        "outcomes": Visual(["total_records"], ["short_action_label"]),
        "counties": Visual(DENIAL_MEASURES, ["county_label"]),
        "income_bands": Visual(DENIAL_MEASURES, ["band_order", "income_band"]),
        "purposes": Visual(DENIAL_MEASURES, ["purpose_label"]),
        "sexes": Visual(VOLUME_AND_RATES, ["sex_label"]),
    },
    "trends": {
        "cards": Visual([*SCORECARD_MEASURES, *YOY_EXPRESSIONS]),
        "states": Visual(_VOLUME_MEASURES, ["application_year", "state_name"]),
        "purposes": Visual(_VOLUME_MEASURES, ["application_year", "purpose_label"]),
        "rates": Visual(VOLUME_AND_RATES, ["application_year"]),
    },
    "states": {
        "cards": Visual(SCORECARD_MEASURES),
        "scorecard": Visual(SCORECARD_MEASURES, ["state_name"]),
        "years": Visual(_VOLUME_MEASURES, ["state_name", "application_year"]),
        "purpose_mix": Visual(
            _VOLUME_MEASURES,
            ["state_name", "purpose_label"],
            share_within=["state_name"],
        ),
    },
    "lenders": {
        "scorecard": Visual(LENDER_MEASURES, _LENDER_COLUMNS, SCORECARD_LENDER_LIMIT),
        "scorecard_total": Visual(LENDER_MEASURES, (), SCORECARD_LENDER_LIMIT),
        "purpose_mix": Visual(
            _VOLUME_MEASURES,
            [*_LENDER_COLUMNS, "purpose_label"],
            MIX_LENDER_LIMIT,
            ["lei"],
        ),
        "state_mix": Visual(
            _VOLUME_MEASURES,
            [*_LENDER_COLUMNS, "state_name"],
            MIX_LENDER_LIMIT,
            ["lei"],
        ),
    },
    "borrowers": {
        "cards": Visual(SCORECARD_MEASURES),
        "income_bands": Visual(LENDER_MEASURES, ["band_order", "income_band"]),
        "income_mix": Visual(
            _VOLUME_MEASURES, ["state_name", "income_band"], share_within=["state_name"]
        ),
        "purpose_mix": Visual(
            _VOLUME_MEASURES,
            ["income_band", "purpose_label"],
            share_within=["income_band"],
        ),
        "races": Visual(VOLUME_AND_RATES, ["race_label"]),
        "sexes": Visual(VOLUME_AND_RATES, ["sex_label"]),
    },
}


def publish_pages(
    star: Star,
    output: str,
    pages: Iterable[str] = PAGES,
    slicers: Slicers | None = None,
) -> dict[str, DataFrame]:
    """Publish each visual on the given pages as a `<page>_<visual>` table in a single release."""
    report = Report(star)
    visuals = {
        f"{page}_{name}": visual
        for page in pages
        for name, visual in PAGES[page].items()
    }
    release = Release.draft(star.fact.sparkSession, output)

    def write_visual(table_name: str) -> DataFrame:
        return release.write(table_name, report.evaluate(visuals[table_name], slicers))

    written_tables = map_concurrently(release.spark, write_visual, visuals)
    release.publish()
    return dict(zip(visuals, written_tables, strict=True))
