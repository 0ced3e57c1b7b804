"""Evaluate governed measures on the star schema, grouped by any fields and filtered by slicers."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnull

from lienhouse.errors import InvalidInputError
from lienhouse.functions import labels
from lienhouse.functions.records import utc_date
from lienhouse.operators.joins import null_safe_join, with_scalar_columns
from lienhouse.operators.measures import MEASURES, summarize
from lienhouse.plans.lenders.directory import VOLUME_ORDER, with_lender_label
from lienhouse.plans.reports.trends import YOY_EXPRESSIONS, compute_yoy_changes
from lienhouse.plans.warehouse.dimensions import (
    DIMENSIONS,
    GEOGRAPHY,
    LENDER,
    PROFILE,
    Dimension,
)
from lienhouse.plans.warehouse.star import MeasuredTable, Star
from lienhouse.schema import PROFILE_FIELDS
from lienhouse.session import checkpoint

MAX_TOP_LENDERS = 1_000

# Maps each filtered field to its allowed values.
Slicers = Mapping[str, Collection]


class CalculatedField(NamedTuple):
    """A calculated field's SQL expression and the star schema columns it depends on."""

    sql: str
    columns: tuple[str, ...]


# All fact and dimension columns, plus `lender_label`, are also available as fields.
CALCULATED_FIELDS = {
    "state_name": CalculatedField(labels.state_name("state_code"), ("state_code",)),
    "county_label": CalculatedField(
        labels.county_label("state_code", "county_code"), ("state_code", "county_code")
    ),
    "purpose_label": CalculatedField(
        labels.purpose_label("loan_purpose"), ("loan_purpose",)
    ),
    "action_label": CalculatedField(
        labels.action_label("action_taken"), ("action_taken",)
    ),
    "short_action_label": CalculatedField(
        labels.short_action_label("action_taken"), ("action_taken",)
    ),
    "band_order": CalculatedField(labels.income_band_order("income"), ("income",)),
    "income_band": CalculatedField(
        labels.income_band(labels.income_band_order("income")), ("income",)
    ),
    "race_label": CalculatedField(labels.race_label(), labels.RACE_FIELDS),
    "sex_label": CalculatedField(labels.sex_label("applicant_sex"), ("applicant_sex",)),
    **{
        f"load_{part}": CalculatedField(
            f"{part}({utc_date('load_timestamp')})", ("load_timestamp",)
        )
        for part in ("date", "year", "quarter", "month", "day")
    },
}

# Distinct counts of a dimension column, filtered only by fields of the same dimension.
MEMBER_COUNTS = {
    "distinct_lenders": (LENDER, "lei"),
    "distinct_counties": (GEOGRAPHY, "county_code"),
}

_YEAR = "application_year"


@dataclass(frozen=True)
class Visual:
    """Specification of a chart, table or card.

    Attributes:
        measures: Names of governed measures, `YOY_EXPRESSIONS` or `MEMBER_COUNTS`.
        by: Fields to group by.
        top_lenders: Restricts every cell to the same top N lenders, ranked by volume after
            applying the slicers. Makes `lender_rank` available as a field.
        share_within: Adds `volume_share`, each cell's share of the volume grouped by these fields.
        expected_records: Adds `record_variance`, the actual record count minus this value.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    top_lenders: int | None = None
    share_within: Sequence[str] | None = None
    expected_records: int | None = None


class Report:
    """Evaluates visuals on a star schema, joining only the dimensions that each one needs."""

    def __init__(self, star: Star):
        lenders = star.dimensions[LENDER].rows
        labelled_lenders = MeasuredTable(
            checkpoint(with_lender_label(lenders, lenders))
        )
        self._star = replace(
            star, dimensions={**star.dimensions, LENDER: labelled_lenders}
        )
        tables = [star.fact, *(table.rows for table in self._star.dimensions.values())]
        self.fields = {
            *CALCULATED_FIELDS,
            *(name for table in tables for name in table.columns),
        }

    def evaluate(self, visual: Visual, slicers: Slicers | None = None) -> DataFrame:
        """Return one row per cell of the visual that has records matching the slicers."""
        slicers = slicers or {}
        self._require_known(visual, slicers)
        group_keys = list(visual.by)
        # Defer the year filter: year-over-year changes need the prior year even if not selected.
        year_slicer = {
            name: values for name, values in slicers.items() if name == _YEAR
        }
        other_slicers = {
            name: values for name, values in slicers.items() if name != _YEAR
        }
        fields = [
            *group_keys,
            *slicers,
            "action_taken",
            *(["lei"] if visual.top_lenders else []),
        ]
        all_years = _apply_slicers(
            self._star.records(_required_columns(fields)), fields, other_slicers
        )
        if visual.top_lenders:
            top_lenders = _rank_top_lenders(
                _apply_slicers(all_years, [], year_slicer), visual.top_lenders
            )
            all_years = all_years.join(broadcast(top_lenders), "lei")

        governed_measures = [name for name in visual.measures if name in MEASURES]
        required_measures = list(
            dict.fromkeys([*governed_measures, "total_records", "application_volume"])
        )
        cells = summarize(
            _apply_slicers(all_years, [], year_slicer), group_keys, required_measures
        )
        if any(name in YOY_EXPRESSIONS for name in visual.measures):
            cells = _join_values(
                cells,
                _get_latest_changes(all_years, group_keys, year_slicer),
                group_keys,
            )
        for name in visual.measures:
            if name in MEMBER_COUNTS:
                cells = self._with_member_count(cells, name, group_keys, slicers)

        extra_exprs = []
        if visual.share_within is not None:
            share_keys = list(visual.share_within)
            group_totals = cells.groupBy(*share_keys).agg(
                expr("sum(application_volume) AS whole_volume")
            )
            cells = _join_values(cells, group_totals, share_keys)
            extra_exprs.append(
                "try_divide(application_volume, whole_volume) AS volume_share"
            )
        if visual.expected_records is not None:
            extra_exprs.append(
                f"total_records - {int(visual.expected_records)} AS record_variance"
            )
        return cells.selectExpr(*group_keys, *visual.measures, *extra_exprs)

    def _require_known(self, visual: Visual, slicers: Slicers) -> None:
        groupable_fields = self.fields | (
            {"lender_rank"} if visual.top_lenders else set()
        )
        unknown = {
            *(set(visual.by) - groupable_fields),
            *(set(slicers) - self.fields),
            *(set(visual.share_within or ()) - set(visual.by)),
            *(set(visual.measures) - {*MEASURES, *YOY_EXPRESSIONS, *MEMBER_COUNTS}),
        }
        if unknown:
            raise InvalidInputError(f"Unknown fields or measures: {sorted(unknown)}")
        if (
            visual.top_lenders is not None
            and not 0 < visual.top_lenders <= MAX_TOP_LENDERS
        ):
            raise InvalidInputError(f"A top list has 1 to {MAX_TOP_LENDERS} lenders")

    def _with_member_count(
        self,
        cells: DataFrame,
        measure: str,
        group_keys: Sequence[str],
        slicers: Slicers,
    ) -> DataFrame:
        dimension, column = MEMBER_COUNTS[measure]
        members = self._star.dimensions[dimension].rows
        dim_fields = [
            f
            for f in [*group_keys, *slicers]
            if _required_columns([f]) <= set(members.columns)
        ]
        dim_group_keys = [field for field in group_keys if field in dim_fields]
        filtered = _apply_slicers(
            members,
            dim_fields,
            {f: values for f, values in slicers.items() if f in dim_fields},
        )
        counts = filtered.groupBy(*dim_group_keys).agg(
            expr(f"count(DISTINCT {column}) AS {measure}")
        )
        return _join_values(cells, counts, dim_group_keys)


def dimensions_for(visual: Visual, slicers: Slicers | None = None) -> list[Dimension]:
    """Return the dimensions to build, skipping the expensive profile dimension if it is unused."""
    columns = _required_columns([*visual.by, *(slicers or ())])
    uses_profiles = columns & {
        PROFILE.key,
        *PROFILE.identity,
        "profile_hash",
        *PROFILE_FIELDS,
    }
    return [
        dimension
        for dimension in DIMENSIONS
        if dimension is not PROFILE or uses_profiles
    ]


def _required_columns(fields: Sequence[str]) -> set[str]:
    return {
        column
        for name in fields
        for column in (
            CALCULATED_FIELDS[name].columns if name in CALCULATED_FIELDS else [name]
        )
    }


def _apply_slicers(df: DataFrame, fields: Sequence[str], slicers: Slicers) -> DataFrame:
    """Add any calculated fields listed in `fields` to `df`, then filter it by the slicers."""
    calculated_columns = {
        n: expr(CALCULATED_FIELDS[n].sql) for n in fields if n in CALCULATED_FIELDS
    }
    df = df.withColumns(calculated_columns)
    for name, values in slicers.items():
        is_selected = col(name).isin([value for value in values if value is not None])
        df = df.filter(is_selected | isnull(name) if None in values else is_selected)
    return df


def _rank_top_lenders(records: DataFrame, limit: int) -> DataFrame:
    volumes = summarize(records, ["lei"], ["application_volume"]).filter(
        "application_volume > 0"
    )
    top_lenders = volumes.orderBy(desc("application_volume"), "lei").limit(limit)
    return top_lenders.selectExpr(
        "lei", f"row_number() OVER (ORDER BY {VOLUME_ORDER}) AS lender_rank"
    )


def _get_latest_changes(
    all_years: DataFrame, group_keys: Sequence[str], year_slicer: Slicers
) -> DataFrame:
    """Return the year-over-year changes for each cell's latest selected year."""
    yoy_changes = compute_yoy_changes(
        all_years, [field for field in group_keys if field != _YEAR]
    )
    latest_exprs = (
        expr(f"max_by({name}, {_YEAR}) AS {name}") for name in YOY_EXPRESSIONS
    )
    return (
        _apply_slicers(yoy_changes, [], year_slicer)
        .groupBy(*group_keys)
        .agg(*latest_exprs)
    )


def _join_values(
    cells: DataFrame, values: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `values`, which must be unique on `join_keys` (a single row if there are none)."""
    return (
        null_safe_join(cells, values, join_keys, "left")
        if join_keys
        else with_scalar_columns(cells, values)
    )
