"""Context managers that inject write failures and force large-table query plans in tests."""

from contextlib import contextmanager

import pytest

from clickledger.operators import joins, journeys
from clickledger.session import overriding
from clickledger.sources.warehouse import Warehouse


@contextmanager
def stopping_at(table_name, method="append"):
    """Fail writes to ``table_name`` to simulate node loss, and assert that the error propagates."""
    original_write = getattr(Warehouse, method)

    def failing_write(warehouse, table, df):
        if table.name == table_name:
            raise OSError("stopped for the test")
        return original_write(warehouse, table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, method, failing_write)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def plans_for_large_tables(spark):
    """Force large-table code paths: no broadcast joins, hot key salting and many ranges."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, overriding(spark, spark_conf):
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "HOT_KEY_ROWS", 3)
        patch.setattr(joins, "HOT_KEY_BUCKETS", 4)
        patch.setattr(journeys, "BLOCK_ROWS", 3)
        yield
