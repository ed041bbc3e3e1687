import pytest


@pytest.fixture(scope="session")
def sample(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture
def many_ranges(settings):
    """Disable AQE coalescing and automatic broadcast joins so small inputs span partitions as large ones would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
