"""Data quality checks that reconcile the warehouse with its staging table before publishing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienhouse.domain import OUTCOMES
from lienhouse.errors import DataQualityError
from lienhouse.functions.sql import in_list
from lienhouse.operators.parallel import run_concurrently
from lienhouse.plans.warehouse.dimensions import DIMENSIONS
from lienhouse.plans.warehouse.staging import STAGING
from lienhouse.plans.warehouse.star import Star
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import create_small_dataframe

NOT_EMPTY_CHECK = "Staging is not empty"


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    check_no: int
    check_name: str
    actual_count: int
    expected_count: int
    status: str


def validate_warehouse(spark: SparkSession, warehouse: str) -> list[CheckResult]:
    """Run read-only checks on the published warehouse. Use `require_pass` to enforce them."""
    release = Release.open(spark, warehouse)
    return run_checks(release.read(STAGING), Star.read(release))


def run_checks(staging: DataFrame, star: Star) -> list[CheckResult]:
    """Run all thirteen checks in two passes: fact validation and staging reconciliation."""
    (key_stats,), (row_stats,) = run_concurrently(
        staging.sparkSession,
        lambda: _key_counts(star).collect(),
        lambda: _mapping_counts(staging, star.fact).collect(),
    )

    def check_equal(name: str, actual: int, expected: int = 0) -> tuple:
        return name, actual, expected, actual == expected

    results = [
        check_equal(
            "Staging has as many rows as there are facts",
            row_stats.staged,
            row_stats.facts,
        ),
        check_equal(
            "There are as many facts as staging rows", row_stats.facts, row_stats.staged
        ),
        check_equal("Staging row ids are unique", row_stats.sharing_an_id),
        check_equal("Facts have all five keys", key_stats.null_keys),
        check_equal("Action codes are 1 to 8", key_stats.invalid_actions),
        check_equal("Loan amounts are positive", key_stats.invalid_amounts),
        check_equal("Fact keys are found in their dimensions", key_stats.unknown_keys),
        check_equal(
            "Staging rows and facts balance", row_stats.staged - row_stats.facts
        ),
        (NOT_EMPTY_CHECK, row_stats.staged, 1, row_stats.staged > 0),
        check_equal("No staging row has several facts", row_stats.surplus_facts),
        check_equal("Every staging row has a fact", row_stats.without_fact),
        check_equal("Every fact has a staging row", row_stats.without_source),
        check_equal(
            "Facts carry the year, amount and income of their source",
            row_stats.differing_pairs,
        ),
    ]
    return [
        CheckResult(check_no, name, actual, expected, "PASS" if passed else "FAIL")
        for check_no, (name, actual, expected, passed) in enumerate(results, 1)
    ]


def require_pass(checks: Sequence[CheckResult]) -> None:
    """Raise `DataQualityError` if no checks were run or any failed, listing the failures."""
    if not checks:
        raise DataQualityError("No warehouse check was run")
    if failed := [check.check_name for check in checks if check.status != "PASS"]:
        raise DataQualityError(f"Warehouse checks not passed: {'; '.join(failed)}")


def checks_to_dataframe(
    spark: SparkSession, checks: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    schema = "check_no int, check_name string, actual_count bigint, expected_count bigint, status string"
    return create_small_dataframe(spark, checks, schema)


def _key_counts(star: Star) -> DataFrame:
    facts = star.records(["action_taken"])
    for dimension, table in star.dimensions.items():
        dimension_keys = table.rows.selectExpr(
            dimension.key, f"true AS known_{dimension.key}"
        )
        facts = star.join(
            facts, dimension, dimension_keys, 2 * table.size_of([dimension.key])
        )

    def any_null(prefix: str) -> str:
        return " OR ".join(
            f"{prefix}{dimension.key} IS NULL" for dimension in DIMENSIONS
        )

    return facts.selectExpr(
        f"count_if({any_null('')}) AS null_keys",
        f"count_if({any_null('known_')}) AS unknown_keys",
        f"count_if(NOT {in_list('action_taken', OUTCOMES)}) AS invalid_actions",
        "count_if(loan_amount <= 0) AS invalid_amounts",
    )


def _mapping_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the counts that reconcile staging rows with facts.

    Both tables are counted per id in a single shuffle, so duplicate ids cause no join fan-out.
    An id's mismatch count is its `staged * facts` pairs minus the pairs with equal values.
    """
    measures = ["loan_amount", "income"]
    combined = staging.selectExpr(
        "stg_row_id AS id",
        "activity_year AS year",
        *measures,
        "1L AS staged",
        "0L AS facts",
    ).union(fact.selectExpr("source_row_id", "application_year", *measures, "0L", "1L"))
    sum_exprs = [F.expr("sum(staged) AS staged"), F.expr("sum(facts) AS facts")]
    counts_by_id = (
        combined.repartition("id")
        .groupBy("id", "year", *measures)
        .agg(*sum_exprs)
        .groupBy("id")
        .agg(*sum_exprs, F.expr("sum(staged * facts) AS equal_pairs"))
    )
    metrics = {
        "staged": "staged",
        "facts": "facts",
        "sharing_an_id": "IF(staged > 1, staged, 0)",
        "surplus_facts": "greatest(facts - 1, 0)",
        "without_fact": "IF(facts = 0 OR id IS NULL, staged, 0)",
        "without_source": "IF(staged = 0 OR id IS NULL, facts, 0)",
        "differing_pairs": "IF(id IS NULL, 0, staged * facts - equal_pairs)",
    }
    return counts_by_id.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
