"""Missed check-ins and counts carried over gaps, on made-up reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import rows_of
from grainline.operators import epidemic as ep

DAY = 86_400_000


def _day(n: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=n)


def test_missing_reports_never_lower_a_total(spark):
    r = random.Random(5)
    rows = []
    for state, county in [("s", "a"), ("s", "b"), ("t", "a"), ("t", "c")]:
        cases = deaths = 0
        for day in range(20 if state == "s" else 12):
            cases, deaths = cases + r.randint(0, 5), deaths + r.randint(0, 2)
            if r.random() < 0.5:
                shown = state.upper() if r.random() < 0.5 else f" {state} "
                rows.append((_day(day), county, shown, cases if r.random() < 0.8 else None, deaths if r.random() < 0.8 else None))
    rows += rows[:7] + [(None, "a", "s", 99, 99), (_day(3), None, "s", 99, 99)]
    typed = spark.createDataFrame(rows, "date date, county string, state string, cases bigint, deaths bigint")
    good = [(d, c, s.strip().upper(), n, m) for d, c, s, n, m in rows if d and c]
    want = []
    for state in ("S", "T"):
        first = min(x[0] for x in good if x[2] == state)
        for day in sorted({x[0] for x in good if x[0] >= first}):
            totals = []
            for field in (3, 4):
                last = {x[1]: x[field] for x in sorted(good, key=lambda x: x[0]) if x[2] == state and x[0] <= day and x[field] is not None}
                totals.append(sum(last.values()) if last else None)
            want.append((state, day, *totals))
    got = rows_of(ep.carried_state_totals(typed))
    assert got == sorted(want, key=repr)
    for a, b in zip(sorted(want), sorted(want)[1:]):
        assert a[0] != b[0] or None in a or (a[2] <= b[2] and a[3] <= b[3])
