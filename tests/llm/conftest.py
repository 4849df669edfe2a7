import pytest

from starmart.llm.lookups import MAX_BROADCAST_ROWS


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled, so small inputs exercise the plans intended for large data."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS.name, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
