"""Generic operators on rows built in the tests."""

from __future__ import annotations

from datetime import datetime

from touchline.operators.sizing import broadcast_if_small


def test_broadcast_only_below_the_limit(spark):
    small = spark.range(5)
    assert "broadcast" in broadcast_if_small(small, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert broadcast_if_small(small, max_rows=3) is small
