"""Fixtures that make small datasets exercise the same code paths as large ones."""

import pytest

from bidwright.session import settings


@pytest.fixture
def many_tasks(spark):
    """Force multiple shuffle partitions and small Arrow batches, even for small inputs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, spark_conf):
        yield
