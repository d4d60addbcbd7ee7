from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tidegauge.operators.skew import BROADCAST_SETTING


@pytest.fixture(scope="session")
def sessions(spark: SparkSession) -> dict[str, SparkSession]:
    """Return the default session and one with broadcast joins disabled, keyed by join strategy."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set(BROADCAST_SETTING, "-1")
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return {"broadcast": spark, "shuffle": shuffle_session}
