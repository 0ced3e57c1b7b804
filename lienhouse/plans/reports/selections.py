"""Apply all saved slicer selections to the records in a single pass.

Each record is tagged with a bitmask of the selections it matches. Records are aggregated by
bitmask before being exploded by selection, which avoids duplicating each record per selection.
"""

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, Row

from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import array, in_list, struct
from lienhouse.sources.tables import create_small_dataframe

# Maps each list column of the selections table to the field it filters.
SLICER_FIELDS = {
    "years": "year",
    "states": "state",
    "purposes": "purpose",
    "counties": "county",
    "leis": "lender",
}
MAX_SELECTIONS = 2_000

# The columns that `Selections.mark` adds.
BITMASK_COLUMNS = ("selection_block", "selected", "selected_in_any_year")

_SELECTIONS_PER_BLOCK = 63


class Selections:
    """Saved slicer selections. They are created manually, so are few enough to collect.

    A null or empty list matches every record; any other list matches only the values it contains.
    """

    def __init__(self, selections_df: DataFrame):
        self._rows = sorted(
            selections_df.take(MAX_SELECTIONS + 1),
            key=lambda row: row.selection_id or 0,
        )
        self._ids = [row.selection_id for row in self._rows]
        if len(self._rows) > MAX_SELECTIONS:
            raise InvalidInputError(
                f"Export at most {MAX_SELECTIONS} selections at a time"
            )
        if len(set(self._ids) - {None}) < len(self._ids):
            raise InvalidInputError("selection_id must be filled and unique")
        control_totals = [
            (row.selection_id, row.expected_records) for row in self._rows
        ]
        schema = "selection_id bigint, expected_records bigint"
        self.controls = create_small_dataframe(
            selections_df.sparkSession, control_totals, schema
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `BITMASK_COLUMNS`, emitting each row at most once per block of 63 selections.

        `df` must contain the slicer fields.
        """
        non_year_slicers = [name for name in SLICER_FIELDS if name != "years"]
        block_bitmasks = array(
            struct(
                of_year=_bitmask_sql(block, ["years"]),
                selected_in_any_year=_bitmask_sql(block, non_year_slicers),
            )
            for block in list(batched(self._rows, _SELECTIONS_PER_BLOCK)) or [()]
        )
        return (
            df.selectExpr(
                "*", f"posexplode({block_bitmasks}) AS (selection_block, bits)"
            )
            .filter("bits.selected_in_any_year <> 0")
            .selectExpr(
                "* EXCEPT (bits)",
                "bits.of_year & bits.selected_in_any_year AS selected",
                "bits.selected_in_any_year",
            )
        )

    def deal(self, df: DataFrame, bitmask: str = "selected") -> DataFrame:
        """Explode tagged rows to one row per `selection_id` set in the SQL expression `bitmask`."""
        ids_expr = f"CAST({array(f'{selection_id}L' for selection_id in self._ids)} AS ARRAY<BIGINT>)"
        return (
            df.selectExpr(
                "*",
                f"explode(sequence(0, {min(len(self._ids), _SELECTIONS_PER_BLOCK)})) AS bit",
            )
            .filter(f"bit_get({bitmask}, bit) = 1")
            .selectExpr(
                "*",
                f"{ids_expr}[selection_block * {_SELECTIONS_PER_BLOCK} + bit] AS selection_id",
            )
        )


def _bitmask_sql(block: Iterable[Row], slicer_names: Iterable[str]) -> str:
    """Build SQL for the bitmask of selections that a record matches on all the given slicers."""

    def slicer_bitmask_sql(name: str) -> str:
        unfiltered_mask, filter_exprs = 0, []
        for bit, row in enumerate(block):
            if not row[name]:
                unfiltered_mask |= 1 << bit
            elif values := sorted(set(row[name]) - {None}):
                filter_exprs.append(
                    f"IF({in_list(SLICER_FIELDS[name], values)}, {1 << bit}L, 0L)"
                )
        return f"({' | '.join([f'{unfiltered_mask}L', *filter_exprs])})"

    return " & ".join(map(slicer_bitmask_sql, slicer_names))
