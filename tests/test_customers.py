"""Products bought together and customer scores against plain counting, on made-up invoices."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import baskets
from grainline.operators import retail as rt
from grainline.operators.ranking import with_score
from grainline.plans import retail as jobs


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_jobs_match_duckdb_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(jobs.products_bought_together(spark, tables)) == duck_rows(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL, tables)
    assert rows_of(jobs.customer_rfm(spark, tables)) == duck_rows(rt.CUSTOMER_RFM_SQL, tables)


def test_share_is_exact_and_a_large_invoice_forms_few_pairs(spark):
    # 100 invoices: "a" and "b" meet in exactly 7 of them; one invoice holds 3,000 products found nowhere else.
    rows = [(str(i), "a") for i in range(50)] + [(str(i), "b") for i in range(43, 93)] + [("big", f"x{i}") for i in range(3000)]
    rows += [(str(i), "c") for i in range(93, 99)] + [("C1", "a"), ("C1", "b"), ("0", "a")]
    lines = spark.createDataFrame(rows, "invoice_no string, stock_code string")
    assert rows_of(baskets.products_bought_together(lines, 0.07)) == [("a", "b", 7, 50, 50, 7 * 100 / 2500)]
    assert baskets.products_bought_together(lines, 0.0701).count() == 0
    assert baskets.products_bought_together(lines.limit(0)).count() == 0


def test_pairs_equal_plain_count(spark):
    r = random.Random(1)
    held = {str(i): set(r.choices("abcdefgÄé", k=r.randint(1, 6))) for i in range(200)}
    lines = spark.createDataFrame([(i, p) for i, ps in held.items() for p in [*ps, *ps]], "invoice_no string, stock_code string")
    want = []
    for a, b in itertools.combinations(sorted("abcdefgÄé"), 2):
        both, n_a, n_b = (sum(s <= ps for ps in held.values()) for s in ({a, b}, {a}, {b}))
        if both * 10 >= 200:
            want.append((a, b, both, n_a, n_b, round(both * 200 / (n_a * n_b), 9)))
    assert rows_of(baskets.products_bought_together(lines, "0.1")) == sorted(want, key=repr)


def test_scores_over_many_ranges(spark):
    r = random.Random(2)
    values = [r.choice([None, 1, 1, 1, r.randint(-50, 10**12)]) for _ in range(3000)]
    ordered = sorted(values, key=lambda v: (v is not None, v or 0))
    upto = {v: i + 1 for i, v in enumerate(ordered)}
    df = spark.createDataFrame(list(enumerate(values)), "id int, v bigint")
    for top in (5, 100):
        got = with_score(df, "v", "s", top)
        assert got.columns == ["id", "v", "s"]
        assert rows_of(got) == sorted(((i, v, -(-top * upto[v] // 3000)) for i, v in enumerate(values)), key=repr)


def test_odd_prices_and_dates(spark):
    rows = [
        ("1", "a", "d", 3, "7/4/2020 9:05", 0.00005, 7, "x"), ("1", "a", "d", 2, "13/4/2020 9:05", float("nan"), 7, "x"),
        ("2", "a", "d", -1, "12/31/2019 23:59", 1.1, 7, "x"), ("C3", "a", "d", 1, "8/4/2020 9:05", 9.0, 7, "x"),
        ("4", "a", "d", 1, "7/5/2020", float("inf"), 8, "x"), ("5", "a", "d", 1, "7/5/2020 24:00", 1e300, 8, "x"),
    ]
    got = {r.customer_id: r for r in rt.customer_rfm(spark.createDataFrame(rows, rt.RETAIL_SCHEMA)).collect()}
    assert (str(got[7].last_purchase), got[7].invoices, got[7].revenue) == ("2020-07-04", 2, Decimal("-1.0997"))
    assert (got[8].last_purchase, got[8].invoices, got[8].revenue) == (None, 2, Decimal(0))
    assert [got[7].recency_score, got[8].recency_score, got[7].frequency_score, got[8].revenue_score] == [5, 3, 5, 5]
