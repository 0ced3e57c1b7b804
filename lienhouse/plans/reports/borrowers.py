"""Outcomes by income band, race and sex. These are descriptive and do not imply causation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions import labels
from lienhouse.functions.sql import in_list
from lienhouse.operators.assertions import assert_rows
from lienhouse.operators.measures import (
    IS_APPLICATION,
    VOLUME_AND_RATES,
    pre_aggregate,
    summarize,
)
from lienhouse.plans.reports.top_lenders import SEGMENTS

_SEGMENT_MEASURES = ("total_records", *VOLUME_AND_RATES)


def outcomes_by_income(records: DataFrame) -> DataFrame:
    """Compute volume, decision rates and average originated amount by income band."""
    measures = [*VOLUME_AND_RATES, "average_originated_amount"]
    bands = summarize(
        records, {"band_order": labels.income_band_order("income")}, measures
    )
    return bands.selectExpr(f"{labels.income_band('band_order')} AS income_band", "*")


def income_mix(records: DataFrame) -> DataFrame:
    """Compute volume shares by income band within each state and by purpose within each band."""
    partition_keys = (
        "segment_kind, IF(segment_kind = 'state', segment_code, string(band_order))"
    )
    share_expr = f"application_volume / sum(application_volume) OVER (PARTITION BY {partition_keys})"
    return (
        records.filter(IS_APPLICATION)
        .selectExpr(SEGMENTS, f"{labels.income_band_order('income')} AS band_order")
        .groupBy("segment_kind", "segment_code", "band_order")
        .agg(expr("count(*) AS application_volume"))
        .selectExpr(
            "segment_kind",
            "segment_code",
            f"{labels.income_band('band_order')} AS income_band",
            "application_volume",
            f"{share_expr} AS volume_share",
        )
    )


def outcomes_by_race(records: DataFrame) -> DataFrame:
    """Compute volume and decision rates for each of the nine race labels found in the data."""
    partial_aggs = pre_aggregate(records, labels.RACE_FIELDS, _SEGMENT_MEASURES)
    by_race = summarize(
        partial_aggs, {"race_label": labels.race_label()}, _SEGMENT_MEASURES
    )
    is_allowed = in_list("race_label", labels.RACE_LABELS)
    return assert_rows(
        by_race, is_allowed, "Records fall under a race label that the report lacks"
    )


def outcomes_by_sex(records: DataFrame) -> DataFrame:
    """Compute volume and decision rates by applicant sex."""
    return summarize(
        records, {"sex_label": labels.sex_label("applicant_sex")}, _SEGMENT_MEASURES
    )
