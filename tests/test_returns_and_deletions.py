"""Returns traced to purchases, deleted cells, cohorts, fevers and keywords, on made-up rows."""

from __future__ import annotations

import random

import pytest

from conftest import rows_of
from grainline.operators import cells as cl
from grainline.operators import retail as rt
from grainline.plans import retail as retail_jobs


def traced(lines: list[tuple]) -> list[tuple]:
    """One unit after the other: the oldest unit still there goes back first."""
    stock, out = {}, {}
    for day, back, invoice, customer, product, n in sorted((d, i[0] == "C", i, c, p, q) for i, p, q, d, c in lines):
        held = stock.setdefault((customer, product), [])
        if back and n < 0:
            for _ in range(-n):
                key = (customer, product, held.pop(0) if held else None, invoice)
                out[key] = out.get(key, 0) + 1
        elif not back and n > 0:
            held += [invoice] * n
    return sorted(((*k, n) for k, n in out.items()), key=repr)


def test_returns_equal_a_walk_unit_by_unit(spark):
    r = random.Random(60)
    lines = []
    for i in range(600):
        back = r.random() < 0.45
        lines.append((f"{'C' if back else ''}{r.randint(100, 250)}", r.choice("ab"), r.randint(1, 6) * (-1 if back else 1) * r.choice([1, 1, 1, 1, -1]), r.randint(1, 28), r.randint(1, 5)))
    # An invoice has one date.
    lines = [(i, p, q, sum(map(ord, i)) * int(i[-3:]) % 28 + 1, c) for i, p, q, _, c in lines]
    rows = [(i, p, "d", q, f"3/{d}/2020 9:05", 1.0, c, "x") for i, p, q, d, c in lines]
    df = spark.createDataFrame([*rows, ("C9", "a", "d", -5, "no date", 1.0, 1, "x")], rt.RETAIL_SCHEMA)
    assert rows_of(rt.returned_purchases(df)) == traced(lines)


def test_no_return_reads_all_later_ones(spark):
    """A frame that ends with the group is read anew for each row: quadratic for a product bought very often."""
    plan = rt.returned_purchases(spark.createDataFrame([], rt.RETAIL_SCHEMA))._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan
    assert "unboundedfollowing" not in plan


def test_stored_returns_add_up(spark, odd_dir):
    clean = retail_jobs.clean_transactions(spark, odd_dir)
    got = {r[0]: r[1] for r in rt.returned_purchases(clean).groupBy("return_invoice").agg({"quantity": "sum"}).collect()}
    back = clean.where("invoice_no like 'C%' and quantity < 0").groupBy("invoice_no").agg({"quantity": "sum"})
    assert got == {r[0]: -r[1] for r in back.collect()}


def test_later_puts_fill_deleted_cells_again(spark):
    cells = spark.createDataFrame(
        [("r", "a", "x", "old", 1), ("r", "a", "x", "new", 5), ("r", "a", "y", "v", 1), ("r", "b", "y", "v", 3), ("s", "a", "x", "v", 1), ("t", "a", "x", "v", 9)],
        "row_key string, family string, qualifier string, value string, seq bigint",
    )
    deletions = spark.createDataFrame(
        [(4, "r", "a", ["x", None]), (2, "r", None, ["x"]), (7, "s", "a", None), (8, "t", None, None), (9, "r", "b", []), (9, None, None, None)],
        "seq bigint, row_key string, family string, columns array<string>",
    )
    left = [("r", "a", "x", "new", 5), ("r", "b", "y", "v", 3), ("t", "a", "x", "v", 9)]
    once = cl.without_deleted(cells, deletions)
    assert rows_of(once) == left and rows_of(cl.without_deleted(once, deletions)) == left
