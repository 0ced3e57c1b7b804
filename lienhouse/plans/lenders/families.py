"""Cluster lenders into families by shared name, for reviewing name collisions and acquisitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.operators.components import connected_components
from lienhouse.operators.joins import lookup_join, measure_bytes
from lienhouse.session import checkpoint


def cluster_lenders_by_name(records: DataFrame) -> DataFrame:
    """Assign each `lei` in the institution `records` to a family, keyed by its smallest `lei`.

    Lenders that share a name are each linked to the smallest `lei` with that name rather than
    pairwise, so the number of edges grows linearly instead of quadratically.
    """
    lei_name_pairs = checkpoint(records.select("lei", "lender_name").distinct()).filter(
        "lei <> ''"
    )
    # Each lookup table has no more rows than `lei_name_pairs` and is at most twice as wide.
    max_lookup_bytes = 2 * measure_bytes(lei_name_pairs)
    named_lenders = lei_name_pairs.filter("lender_name IS NOT NULL")
    min_lei_by_name = named_lenders.groupBy("lender_name").agg(
        expr("min(lei) AS first_holder")
    )
    edges = lookup_join(
        named_lenders,
        min_lei_by_name,
        ["lender_name"],
        salt_by=["lei"],
        table_bytes=max_lookup_bytes,
    )
    components = connected_components(edges.select("lei", "first_holder")).toDF(
        "lei", "root"
    )

    # Each name belongs to exactly one family, so count it once, under its smallest `lei`.
    members = (
        lei_name_pairs.selectExpr("lei", "0 AS names")
        .union(min_lei_by_name.selectExpr("first_holder", "1"))
        .groupBy("lei")
        .agg(expr("sum(names) AS names"))
        .join(components, "lei", "left")
        .selectExpr("lei", "coalesce(root, lei) AS family_lei", "names")
    )
    family_stats = members.groupBy("family_lei").agg(
        expr("count(*) AS family_size"), expr("sum(names) AS family_names")
    )
    return lookup_join(
        members,
        family_stats,
        ["family_lei"],
        salt_by=["lei"],
        table_bytes=max_lookup_bytes,
    ).select("lei", "family_lei", "family_size", "family_names")
