"""Display labels that disambiguate lenders with the same name, and lender volume rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lienhouse.operators.measures import summarize
from lienhouse.operators.numbering import number_rows

# Sort order for all lender rankings. `lei` is the tiebreaker, so ranks have no gaps.
VOLUME_ORDER = "application_volume DESC, lei"


def lender_labels(lenders: DataFrame) -> DataFrame:
    """Build `lender_label` from each lender's name, appending an `lei` suffix to duplicate names.

    Unnamed lenders fall back to their `lei`. Duplicates are detected across the whole dimension,
    so labels never depend on a filter. The join key is `lei`, so common names cannot cause skew.
    """
    lender_names = lenders.selectExpr("lei", "nullif(trim(lender_name), '') AS name")
    unique_name_lenders = (
        lender_names.groupBy("name")
        .agg(expr("min(lei) AS lei"), expr("count(*) = 1 AS is_sole_holder"))
        .filter("is_sole_holder")
        .drop("name")
    )
    label_expr = "coalesce(IF(is_sole_holder, name, concat(name, ' (', right(lei, 6), ')')), lei)"
    return lender_names.join(unique_name_lenders, "lei", "left").selectExpr(
        "lei", f"{label_expr} AS lender_label"
    )


def with_lender_label(
    rows: DataFrame, lenders: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `lender_label` to aggregated rows, using `lei` for lenders missing from the dimension."""
    labelled_rows = rows.join(lender_labels(lenders), "lei", how)
    return labelled_rows.withColumn("lender_label", expr("coalesce(lender_label, lei)"))


def ranked_directory(records: DataFrame, lenders: DataFrame) -> DataFrame:
    """Return every known or active lender with its label, volume and rank (null if no volume)."""
    volumes = summarize(records, ["lei"], ["application_volume"])
    directory = with_lender_label(volumes, lenders, "full").fillna(
        0, ["application_volume"]
    )
    return number_rows(
        directory, [desc("application_volume"), "lei"], "place"
    ).selectExpr(
        "lei",
        "lender_label",
        "application_volume",
        "IF(application_volume > 0, place, NULL) AS volume_rank",
        "application_volume > 0 AND place <= 10 AS is_top_10",
        "application_volume > 0 AND place <= 15 AS is_top_15",
    )
