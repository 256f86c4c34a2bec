import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture
def without_broadcasts(configure, few_partitions):
    """Disable broadcasts and lower the skew threshold so small inputs use large-input paths."""
    configure(
        {
            "spark.orderloom.broadcastBytes": "0",
            "spark.orderloom.heavyKeyRows": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
