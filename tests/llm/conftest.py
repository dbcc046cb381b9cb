from __future__ import annotations

import pytest

from cohortwise.operators.sizing import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that mimics large-corpus plans by disabling broadcast joins and forcing skew join splits."""
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
