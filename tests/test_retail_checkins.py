"""Retail cleaning and check-in counts."""

from __future__ import annotations

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import retail as rt
from grainline.plans import retail as rt_jobs


def _lines(spark, rows):
    return spark.createDataFrame(
        [("1", "s", d, 1, "1/1/2020 0:00", 1.0, c, k) for c, d, k in rows], rt.RETAIL_SCHEMA
    )


def test_cleaning_keeps_spaces_and_drops_null_or_zero(spark):
    lines = _lines(
        spark,
        [(None, "a", "B"), (0, "b", "B"), (5, None, "B"), (6, "", "B"), (7, " ", "B"), (8, "ok", "B")],
    )
    assert sorted(r.customer_id for r in rt.clean_transactions(lines).collect()) == [7, 8]
    assert tuple(rt.cleaning_counts(lines).first()) == (6, 2)


def test_customers_by_country_and_tie_break(spark):
    lines = _lines(
        spark, [(1, "x", "B"), (1, "x", "B"), (2, "x", "B"), (1, "x", "A"), (3, "x", "A"), (4, "x", "C")]
    )
    by = rt.customers_by_country(rt.clean_transactions(lines))
    assert rows_of(by) == [("A", 2), ("B", 2), ("C", 1)]
    assert [tuple(r) for r in rt.top_countries(by, 1).collect()] == [("A", 2)]


def test_approx_customers_within_bound(spark, sf001):
    exact = dict(rows_of(rt_jobs.customers_by_country(spark, sf001)))
    approx = dict(rows_of(rt_jobs.approx_customers_by_country(spark, sf001)))
    assert set(exact) == set(approx)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= max(0.1 * n, 1)


def test_cleaning_job_writes_untrimmed_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    clean = rt_jobs.retail_cleaning(spark, sf001, out)
    assert rows_of(clean) == duck_rows(rt.CLEAN_TRANSACTIONS_SQL, sf001)
    with pytest.raises(Exception):
        rt_jobs.retail_cleaning(spark, sf001, out)


DUCKDB_SQL = {
    "clean_transactions": (rt_jobs.clean_transactions, rt.CLEAN_TRANSACTIONS_SQL),
    "cleaning_counts": (rt_jobs.cleaning_counts, rt.CLEANING_COUNTS_SQL),
    "customers_by_country": (rt_jobs.customers_by_country, rt.CUSTOMERS_BY_COUNTRY_SQL),
    "monthly_revenue": (rt_jobs.monthly_revenue, rt.MONTHLY_REVENUE_SQL),
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    job, sql = DUCKDB_SQL[name]
    assert rows_of(job(spark, tables)) == duck_rows(sql, tables)


def test_top_countries_reads_the_written_csv(spark, sf001, tmp_path):
    got = rt_jobs.top_countries(spark, sf001, str(tmp_path / "top"))
    assert rows_of(got) == duck_rows(rt.TOP_COUNTRIES_SQL, sf001)
    assert (tmp_path / "top" / "clean").exists()


def test_monthly_revenue_splits_cancellations(spark):
    rows = [
        ("1", "s", "d", 2, "12/1/2019 9:16", 0.61, 7, "A"),
        ("C2", "s", "d", -1, "12/20/2019 10:00", 0.61, 7, "A"),
        ("3", "s", "d", 3, "1/2/2020 0:05", 1.5, 8, "A"),
        ("4", "s", "d", 3, "not a date", 1.5, 8, "A"),
    ]
    lines = spark.createDataFrame(rows, rt.RETAIL_SCHEMA)
    got = {(str(r.month), r.lines, float(r.sales), float(r.cancellations), float(r.net))
           for r in rt.monthly_revenue(lines).collect()}
    assert got == {("None", 1, 4.5, 0.0, 4.5), ("2019-12-01", 2, 1.22, -0.61, 0.61), ("2020-01-01", 1, 4.5, 0.0, 4.5)}
