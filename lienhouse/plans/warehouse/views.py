"""The six analytical views over the star schema."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.plans.analysis import overview
from lienhouse.plans.warehouse.dimensions import GEOGRAPHY, GEOGRAPHY_KEY_EXPRS
from lienhouse.plans.warehouse.staging import STAGING
from lienhouse.plans.warehouse.star import FACT, Star
from lienhouse.schema import TRACT_ATTRIBUTES
from lienhouse.sources.releases import Release


def build_analytical_views(star: Star) -> dict[str, DataFrame]:
    """Return the views keyed by name. The fact table is not scanned until a view is queried."""
    lender_records_df = star.records(["lei"])
    geography_totals_df = overview.lending_totals(star.fact, [GEOGRAPHY.key]).join(
        star.dimensions[GEOGRAPHY].rows, GEOGRAPHY.key
    )
    return {
        "vw_lending_overview": overview.lending_overview(star.records()),
        "vw_application_outcomes": overview.outcome_shares(
            star.records(["action_taken"])
        ),
        "vw_borrower_analysis": overview.borrower_incomes(
            star.records(overview.BORROWER_ATTRIBUTES)
        ),
        "vw_geographic_analysis": geography_totals_df.selectExpr(
            *GEOGRAPHY_KEY_EXPRS,
            *TRACT_ATTRIBUTES,
            "application_count",
            *overview.AMOUNT_AND_INCOME_MEASURES
        ),
        "vw_lender_performance": overview.lending_totals(lender_records_df, ["lei"]),
        "vw_data_quality": overview.data_quality(lender_records_df),
    }


def register_views(views: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view in its Spark session."""
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)


def register_warehouse(spark: SparkSession, warehouse_path: str) -> None:
    """Register the published warehouse's tables and views as temporary views for `spark.sql`."""
    release = Release.open(spark, warehouse_path)
    star = Star.read(release)
    dimensions = {
        dimension.table: table.rows for dimension, table in star.dimensions.items()
    }
    tables = {STAGING: release.read(STAGING), FACT: star.fact, **dimensions}
    register_views({**tables, **build_analytical_views(star)})
