import pytest

from sponsorlens.session import create_child_session


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that simulates large inputs with a low broadcast threshold and small file partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.files.maxPartitionBytes": "256k",
    }
    return create_child_session(spark, settings)
