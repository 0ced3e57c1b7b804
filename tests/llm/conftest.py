"""Fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def small_batches(spark):
    """Use a small Arrow batch size so that groups span multiple batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 7)
    yield
    spark.conf.unset(conf_key)
