"""Student and metric messages: decoding, transforms, publishing, windows."""

from __future__ import annotations

import json
import statistics

import pytest
from grainline.operators import messages as msg


def test_students_fixture(spark):
    rows = [("students-a", 0, i, json.dumps({"age": 18 + i % 2, "id": i, "name": "n", "password": "p"}))
            for i in range(1, 101)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value string")
    decoded = msg.decode_students(df)
    ages = sorted(r.age for r in msg.shift_age(decoded).collect())
    assert ages.count(23) == 50 and ages.count(24) == 50
    assert sorted(r.id for r in msg.keep_above(decoded).collect()) == [97, 98, 99, 100]
    assert msg.keep_even(decoded).count() == 50
