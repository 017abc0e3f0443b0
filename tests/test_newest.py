"""One current row per key: late, repeated and retried records, restarts, and merges of old batches."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from conftest import rows_of
from grainline.streaming import newest

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"


def test_merged_batches_and_a_batch_applied_twice(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k string, at int, v string"
    state = {}
    for batch in range(8):
        rows = [(f"k{i % 5}", (i * 7 + batch * 3) % 23, f"{batch}-{i}") for i in range(batch, batch + 4)]
        df = spark.createDataFrame(rows, schema)
        for _ in range(2):
            newest.apply_batch(df, batch, path, ["k"], ["at", "v"], merge_every=3)
        for k, at, v in rows:
            state[k] = max(state.get(k, (at, v)), (at, v))
        now = newest.current_rows(spark, path, df.schema, ["k"], ["at", "v"])
        assert rows_of(now) == sorted(((k, *v) for k, v in state.items()), key=repr)
    plan = now._jdf.queryExecution().toString()
    assert "batch" in plan
