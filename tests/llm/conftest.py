import pytest

from tests.support import setting


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs shuffle across tasks, as on a cluster."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.shuffle.partitions", 3),
    ):
        yield
