"""Per-key scans checked against a sequential brute force, across block cuts."""

from __future__ import annotations

import random

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import keyed as kd
from grainline.plans import keyed as jobs

SCHEMA = "seq bigint, key bigint, value bigint"


def _trunc_half(s: int, v: int) -> int:
    t = s + v
    return t // 2 if t >= 0 else -((-t) // 2)


def brute(rows):
    """Sequential definitions over rows sorted by seq."""
    by_key = {}
    for seq, key, value in sorted(rows):
        by_key.setdefault(key, []).append((seq, value))
    out = {"sum": set(), "min": set(), "min_by": set(), "reduce": set(), "avg2": set()}
    for key, items in by_key.items():
        total, low, best, state = 0, None, None, None
        for i, (seq, v) in enumerate(items):
            total += v
            low = v if low is None else min(low, v)
            best = (v, seq) if best is None or v < best[0] else best
            state = v if state is None else _trunc_half(state, v)
            out["sum"].add((key, seq, total))
            out["min"].add((key, seq, low))
            out["min_by"].add((key, seq, best[1], best[0]))
            out["reduce"].add((key, seq, state))
            if i % 2 == 1:
                pair = items[i - 1][1] + v
                out["avg2"].add((key, seq, pair // 2 if pair >= 0 else -((-pair) // 2)))
    return out


def test_fixture_values(spark):
    df = spark.createDataFrame(
        [(1, 1, 3), (2, 1, 5), (3, 1, 7), (4, 1, 4), (5, 1, 2), (6, 2, -3), (7, 2, -4)], SCHEMA
    )
    assert [r.running_sum for r in kd.running_sum(df).where("key = 1").orderBy("seq").collect()] == [3, 8, 15, 19, 21]
    assert [r.running_min for r in kd.running_min(df).where("key = 1").orderBy("seq").collect()] == [3, 3, 3, 3, 2]
    assert [r.min_seq for r in kd.running_min_by(df).where("key = 1").orderBy("seq").collect()] == [1, 1, 1, 1, 5]
    assert [r.value for r in kd.running_reduce(df).where("key = 1").orderBy("seq").collect()] == [3, 4, 5, 4, 3]
    assert rows_of(kd.count_window_average(df)) == [(1, 2, 4), (1, 4, 5), (2, 7, -3)]


@pytest.mark.parametrize("block_size", [1, 3, 64, 1 << 22])
def test_blocked_scans_equal_brute_force(spark, block_size):
    # Made-up keyed values: one hot key, negatives, huge values, unsorted storage.
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 1501):
        key = 1 if rnd.random() < 0.3 else rnd.randint(2, 40)
        value = rnd.choice([rnd.randint(-50, 50), rnd.randint(-(10**15), 10**15)])
        rows.append((seq, key, value))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    want = brute(rows)
    assert set(rows_of(kd.running_sum(df, block_size=block_size))) == want["sum"]
    assert set(rows_of(kd.running_min(df, block_size=block_size))) == want["min"]
    assert set(rows_of(kd.running_min_by(df, block_size=block_size))) == want["min_by"]
    assert set(rows_of(kd.running_reduce(df, block_size=block_size))) == want["reduce"]
    assert set(rows_of(kd.count_window_average(df, block_size=block_size))) == want["avg2"]


def test_running_reduce_on_tables_equals_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/keyed_values.parquet").collect()]
    got = set(rows_of(jobs.running_reduce(spark, sf001)))
    assert got == brute(rows)["reduce"]


DUCKDB_SQL = {
    "running_sum": kd.RUNNING_SUM_SQL,
    "running_min": kd.RUNNING_MIN_SQL,
    "running_min_by": kd.RUNNING_MIN_BY_SQL,
    "count_window_average_batch": kd.COUNT_WINDOW_AVERAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb_sql(spark, sf001, name):
    assert rows_of(getattr(jobs, name)(spark, sf001)) == duck_rows(DUCKDB_SQL[name], sf001)
