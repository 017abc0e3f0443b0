"""Epidemic report on hand-built rows and against DuckDB SQL on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck_rows, rows_of
from grainline.operators import epidemic as ep
from grainline.plans import epidemic as jobs

D = dt.date
RAW = [
    ("2020/5/16", "a", "X", "4", "0"),
    ("2020/5/18", "a", "X", "10", "1"),
    ("2020/5/18", "c", "Y", "5", "0"),
    ("2020/05/19", "a", "X", "20", "1"),
    ("2020/05/19", "b", "X", "12", "0"),
    ("2020/05/19", "c", "Y", "800", "57"),
    ("2020/05/19", "d", "Z", "0", "0"),
    ("2020-05-19", "e", "Z", "9", "9"),
]


@pytest.fixture()
def typed(spark):
    raw = spark.createDataFrame(
        RAW, "report_date string, county string, state string, cases string, deaths string"
    )
    return ep.parse_case_reports(raw)


def test_daily_totals_and_increase(typed):
    totals = ep.daily_totals(typed)
    assert rows_of(totals) == sorted(
        [(None, 9, 9), (D(2020, 5, 16), 4, 0), (D(2020, 5, 18), 15, 1), (D(2020, 5, 19), 832, 58)],
        key=repr,
    )
    # 05-16 has no previous day, 05-18 follows a gap: only 05-19 gives a row.
    assert rows_of(ep.daily_increase(totals)) == [(D(2020, 5, 19), 817, 57)]


def test_snapshot_rates_and_rankings(typed):
    snap = ep.state_snapshot(typed, "2020-05-19")
    assert rows_of(snap) == sorted(
        [
            (D(2020, 5, 19), "X", 32, 1, 0.0313),
            (D(2020, 5, 19), "Y", 800, 57, 0.0713),
            (D(2020, 5, 19), "Z", 0, 0, None),
        ],
        key=repr,
    )
    assert rows_of(ep.national_death_rate(snap)) == [(D(2020, 5, 19), 0.0697)]
    assert [r.state for r in ep.most_cases(snap, 2).collect()] == ["Y", "X"]
    assert [r.state for r in ep.most_deaths(snap, 2).collect()] == ["Y", "X"]
    assert [r.state for r in ep.fewest_cases(snap, 2).collect()] == ["Z", "X"]
    assert [r.state for r in ep.fewest_deaths(snap, 2).collect()] == ["Z", "X"]
    rates = ep.death_rates(snap).collect()
    assert sorted((r.sign, r.state) for r in rates) == [(1, "USA"), (2, "X"), (2, "Y"), (2, "Z")]


def test_report_shortcuts_equal_direct_results(typed):
    by_state = ep.state_day_totals(typed)
    assert rows_of(ep.daily_totals_from_states(by_state)) == rows_of(ep.daily_totals(typed))
    assert rows_of(ep.snapshot_from_states(by_state, "2020-05-19")) == rows_of(
        ep.state_snapshot(typed, "2020-05-19")
    )


def test_no_rows_for_a_missing_day(typed):
    snap = ep.state_snapshot(typed, "2021-01-01")
    assert snap.count() == 0
    assert ep.death_rates(snap).count() == 0


def test_null_totals_rank_last_when_highest_first(spark):
    snap = spark.createDataFrame(
        [(D(2020, 5, 19), "A", None, None), (D(2020, 5, 19), "B", 3, 1), (D(2020, 5, 19), None, 3, 2)],
        "date date, state string, totalCases bigint, totalDeaths bigint",
    )
    assert [r.state for r in ep.most_cases(snap, 3).collect()] == [None, "B", "A"]
    assert [r.state for r in ep.fewest_cases(snap, 3).collect()] == ["A", None, "B"]


def test_county_increase_keeps_corrections_and_skips_gaps(spark):
    raw = spark.createDataFrame(
        [
            ("2020/5/1", "k", "S", "5", "1"),
            ("2020/5/2", "k", "S", "4", "1"),
            ("2020/5/2", "k", "S", "4", "1"),
            ("2020/5/4", "k", "S", "9", None),
            ("2020/5/5", "k", "S", "10", "2"),
            ("2020/5/2", None, "S", "1", "1"),
        ],
        "report_date string, county string, state string, cases string, deaths string",
    )
    got = rows_of(ep.county_daily_increase(ep.parse_case_reports(raw)))
    assert got == [("S", "k", D(2020, 5, 2), 3, 1), ("S", "k", D(2020, 5, 5), 1, None)]


DUCKDB_SQL = {
    "parse_case_reports": ep.TYPED_CASE_REPORTS_SQL,
    "daily_totals": ep.DAILY_TOTALS_SQL,
    "daily_increase": ep.DAILY_INCREASE_SQL,
    "state_snapshot": ep.STATE_SNAPSHOT_SQL,
    "national_death_rate": ep.NATIONAL_DEATH_RATE_SQL,
    "most_cases_states": ep.MOST_CASES_SQL,
    "most_deaths_states": ep.MOST_DEATHS_SQL,
    "fewest_cases_states": ep.FEWEST_CASES_SQL,
    "fewest_deaths_states": ep.FEWEST_DEATHS_SQL,
    "death_rates_report": ep.DEATH_RATES_SQL,
    "state_daily_increase": ep.STATE_DAILY_INCREASE_SQL,
    "county_daily_increase": ep.COUNTY_DAILY_INCREASE_SQL,
    "reports_on_date": ep.REPORTS_ON_DATE_SQL,
}


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert rows_of(getattr(jobs, name)(spark, tables)) == duck_rows(DUCKDB_SQL[name], tables)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_report_writes_eight_folders(spark, request, folder, tmp_path):
    sf001 = request.getfixturevalue(folder)
    out = str(tmp_path / "report")
    report = jobs.epidemic_report(spark, sf001, out)
    by_result = {}
    for r in report.collect():
        by_result.setdefault(r.result, []).append(r)
    assert sorted(by_result) == list(range(1, 9))
    assert len(by_result[4]) == 10 and len(by_result[1]) == jobs.daily_totals(spark, sf001).count()
    snap_rows = {(r.state, r.totalCases, r.totalDeaths, r.deathRate) for r in jobs.state_snapshot(spark, sf001).collect()}
    assert {(r.state, r.cases, r.deaths, r.death_rate) for r in by_result[3]} == snap_rows
    totals = {(r.date, r.cases, r.deaths) for r in jobs.daily_totals(spark, sf001).collect()}
    assert {(r.date, r.cases, r.deaths) for r in by_result[1]} == totals
    increase = {tuple(r) for r in jobs.daily_increase(spark, sf001).collect()}
    assert {(r.date, r.cases, r.deaths) for r in by_result[2]} == increase
    rates = {(r.sign, r.state, r.deathRate) for r in jobs.death_rates_report(spark, sf001).collect()}
    assert {(r.sign, r.state, r.death_rate) for r in by_result[8]} == rates
    with pytest.raises(Exception):
        jobs.epidemic_report(spark, sf001, out)


def test_tsv_lines_split_back_into_fields(spark, odd_dir, tmp_path):
    lines = jobs.case_reports_to_tsv(spark, odd_dir, str(tmp_path / "tsv"))
    raw = spark.read.parquet(f"{odd_dir}/case_reports.parquet")
    fields = sorted(tuple(v.split("\t")) for (v,) in lines.collect())
    expected = sorted(tuple("" if x is None else x for x in r) for r in raw.collect())
    assert fields == expected


def test_tsv_lines_read_back_as_the_same_typed_reports(spark, odd_dir, tmp_path):
    from grainline.sources.files import read_tsv

    jobs.case_reports_to_tsv(spark, odd_dir, str(tmp_path / "tsv"))
    schema = "report_date string, county string, state string, cases string, deaths string"
    back = ep.parse_case_reports(read_tsv(spark, str(tmp_path / "tsv"), schema))
    expected = [
        tuple("" if x is None and i in (1, 2) else x for i, x in enumerate(r))
        for r in jobs.parse_case_reports(spark, odd_dir).collect()
    ]
    assert rows_of(back) == sorted(expected, key=repr)


def test_report_from_text_equals_report_from_table(spark, sf001, tmp_path):
    text = str(tmp_path / "tsv")
    jobs.case_reports_to_tsv(spark, sf001, text)
    got = jobs.epidemic_report_from_text(spark, text, str(tmp_path / "report"))
    assert rows_of(got) == rows_of(jobs.epidemic_report(spark, sf001))
