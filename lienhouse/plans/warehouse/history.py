"""The date dimension and the SCD Type 2 history of census tract attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions.records import utc_date
from lienhouse.operators.earliest import aggregate_earliest
from lienhouse.schema import TRACT_ATTRIBUTES
from lienhouse.sources.releases import Release

TRACT_HISTORY = "tract_attribute_history"


def build_date_dimension(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Return every UTC date in the years spanned by `timestamp_column`, with its row count."""
    daily_counts = df.groupBy(
        expr(f"{utc_date(timestamp_column)} AS calendar_date")
    ).agg(expr("count(*) AS total_records"))
    # Referencing the count here lets both uses of `daily_counts` share one scan and one shuffle.
    year_expr = "IF(total_records > 0, year(calendar_date), NULL)"
    date_spine = (
        daily_counts.selectExpr(
            f"sequence(min({year_expr}), max({year_expr})) AS years"
        )
        .selectExpr("explode(years) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31)))", "0L"
        )
    )
    by_date = daily_counts.union(date_spine).groupBy("calendar_date")
    return by_date.agg(expr("sum(total_records) AS total_records")).selectExpr(
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "month(calendar_date) AS month_no",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "quarter(calendar_date) AS quarter_no",
        "concat('Qtr ', quarter(calendar_date)) AS quarter_label",
        "day(calendar_date) AS day_of_month",
        "total_records",
    )


def build_tract_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each tract's attributes. `valid_to_year` is exclusive.

    Each year's values come from its earliest record. A new version starts whenever they differ
    from those of the tract's previous year with records.
    """
    snapshots = aggregate_earliest(
        records.filter("census_tract IS NOT NULL"),
        {"census_tract": "census_tract", "valid_from_year": "activity_year"},
        list(TRACT_ATTRIBUTES),
    )
    window = "OVER (PARTITION BY census_tract ORDER BY valid_from_year)"
    attributes = f"struct({', '.join(TRACT_ATTRIBUTES)})"
    return (
        snapshots.selectExpr(
            "*", f"{attributes} <=> lag({attributes}) {window} AS is_unchanged"
        )
        .filter("NOT is_unchanged")
        .selectExpr(
            "census_tract",
            f"row_number() {window} AS version_no",
            "valid_from_year",
            f"lead(valid_from_year) {window} AS valid_to_year",
            f"lead(valid_from_year) {window} IS NULL AS is_current",
            *TRACT_ATTRIBUTES,
        )
    )


def publish_tract_history(records: DataFrame, output: str) -> DataFrame:
    """Replace the history table in `output` and return the written table."""
    release = Release.draft(records.sparkSession, output)
    history = release.write(TRACT_HISTORY, build_tract_history(records))
    release.publish()
    return history
