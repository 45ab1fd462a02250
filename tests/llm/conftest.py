"""Fixtures for the text operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request: pytest.FixtureRequest) -> None:
    """Lower the partition count so small inputs run faster but still span multiple partitions."""
    if "spark" in request.fixturenames:
        set_conf = request.getfixturevalue("setting")
        set_conf("spark.sql.shuffle.partitions", 3)
        set_conf("spark.sql.leafNodeDefaultParallelism", 2)
        set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
