"""Entry points that fit the models to the records in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.domain import YEARS
from lienhouse.plans.models.approval import train_and_score
from lienhouse.plans.models.denial_odds import denial_odds
from lienhouse.plans.models.peer_groups import peer_groups
from lienhouse.session import scratch_folder
from lienhouse.sources.tables import read_records


def denial_driver_odds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate denial odds ratios for ten income, debt, loan and tract features."""
    return denial_odds(read_records(spark, sf_dir))


def approval_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier years and return approval probabilities for the latest year's decisions."""
    output = scratch_folder(spark, "approval-model")
    return train_and_score(read_records(spark, sf_dir), max(YEARS), output).scores


def lender_peer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each lender with at least twenty applications to one of four peer groups."""
    return peer_groups(read_records(spark, sf_dir))
