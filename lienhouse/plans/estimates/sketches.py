"""Approximate medians, distinct counts and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import STATES
from lienhouse.functions.sql import in_list
from lienhouse.operators.measures import IS_APPLICATION
from lienhouse.operators.scopes import CUBE_KEYS, with_cube_cells
from lienhouse.operators.unpivot import unpivot_fields, complete_field_statistics
from lienhouse.plans.profiling.columns import PROFILE_MISSING_MARKERS
from lienhouse.schema import get_record_fields

# A KLL sketch of this size has a normalized rank error below 0.15% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2_000
# 2^14 HyperLogLog buckets take 8 KB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# This many counters keep the error in a lender's count below 0.1% of its state's volume.
MAX_TRACKED_LENDERS = 4_000

HEAVY_HITTER_THRESHOLD = 0.01
_SHARE_MARGIN = 0.002


def median_cube(df: DataFrame) -> DataFrame:
    """Estimate median income and loan amount per cube cell by merging finest-grain sketches."""
    fields = ("income", "loan_amount")
    base_sketches = df.groupBy("application_year", "state_code", "loan_purpose").agg(
        expr("count(*) AS total_records"),
        *(
            expr(f"kll_sketch_agg_double({f}, {QUANTILE_SKETCH_SIZE}) AS {f}")
            for f in fields
        ),
    )
    cube_groups = with_cube_cells(base_sketches).groupBy(*CUBE_KEYS)
    merged_sketches = cube_groups.agg(
        expr("sum(total_records) AS total_records"),
        *(
            expr(f"kll_merge_agg_double({f}, {QUANTILE_SKETCH_SIZE}) AS {f}")
            for f in fields
        ),
    )
    median_exprs = (
        f"IF(kll_sketch_get_n_double({f}) > 0, kll_sketch_get_quantile_double({f}, 0.5D), NULL) "
        f"AS median_{f}"
        for f in fields
    )
    return merged_sketches.selectExpr(*CUBE_KEYS, "total_records", *median_exprs)


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Return the non-missing value count and approximate distinct count of each raw field."""
    fields = get_record_fields(raw_df.columns)
    sketch_expr = f"hll_sketch_agg(xxhash64(value), {HLL_LG_CONFIG_K})"
    estimates = (
        unpivot_fields(raw_df, fields)
        .filter(f"NOT {in_list('value', PROFILE_MISSING_MARKERS)}")
        .groupBy("field_no")
        .agg(
            expr("count(*) AS value_count"),
            expr(f"hll_sketch_estimate({sketch_expr}) AS distinct_estimate"),
        )
    )
    return complete_field_statistics(
        estimates, fields, ["value_count", "distinct_estimate"]
    ).drop("field_no")


def find_heavy_hitter_lenders(records: DataFrame) -> DataFrame:
    """Find lenders with at least 1% of a covered state's applications.

    The cutoff is below 1% by more than the sketch's error bound, so there are no false negatives.
    """
    share_cutoff = HEAVY_HITTER_THRESHOLD - _SHARE_MARGIN
    max_candidates = int(1 / (share_cutoff - _SHARE_MARGIN)) + 1
    return (
        records.filter(f"{IS_APPLICATION} AND {in_list('state_code', STATES)}")
        .groupBy("state_code")
        .agg(
            expr("count(*) AS state_volume"),
            expr(
                f"approx_top_k(lei, {max_candidates}, {MAX_TRACKED_LENDERS}) AS frequent"
            ),
        )
        .selectExpr("*", "inline(frequent) AS (lei, volume_estimate)")
        .filter(f"volume_estimate >= {share_cutoff}D * state_volume")
        .select("state_code", "lei", "state_volume", "volume_estimate")
    )
