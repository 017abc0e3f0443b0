"""Epidemic report: eight results from cumulative county case reports.

Every report row carries *cumulative* counts, so a day's national figure is a
plain sum over that day's rows and the daily change is a difference between
calendar-adjacent days. All results are small (one row per date or per
state); the work is in the scan and the partial aggregation that shrinks the
raw rows before the first shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.parsing import count_to_long, slash_date
from grainline.functions.rates import half_up_ratio

DEFAULT_DAY = "2020-05-19"
NATIONAL_LABEL = "USA"


def _day(day: str | dt.date) -> F.Column:
    return F.lit(str(day)).cast("date")


def parse_case_reports(raw: DataFrame) -> DataFrame:
    """Raw text reports to typed rows; one output row per input row.

    ``report_date`` in ``yyyy/M/d`` becomes ``date`` (anything else NULL),
    counts become ``bigint`` integer parts (bad text NULL); county and state
    are kept as exact text.
    """
    return raw.select(
        slash_date("report_date").alias("date"),
        F.col("county"),
        F.col("state"),
        count_to_long("cases").alias("cases"),
        count_to_long("deaths").alias("deaths"),
    )


def reports_on_date(typed: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Typed rows of exactly one date (equality: counts are cumulative)."""
    return typed.where(F.col("date") == _day(day))


def daily_totals(typed: DataFrame) -> DataFrame:
    """Result 1: national cumulative cases and deaths per date (NULL date is a group)."""
    return typed.groupBy("date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def daily_increase(totals: DataFrame) -> DataFrame:
    """Result 2: change against the previous *calendar* day, where it has totals.

    A self-join on ``date = previous.date + 1`` rather than ``lag``: a day
    after a gap must give no row. The totals have one row per date, so the
    join is between two tiny inputs.
    """
    cur = totals.alias("cur")
    prev = totals.alias("prev")
    return cur.join(prev, F.col("cur.date") == F.date_add(F.col("prev.date"), 1), "inner").select(
        F.col("cur.date").alias("date"),
        (F.col("cur.cases") - F.col("prev.cases")).alias("caseIncrease"),
        (F.col("cur.deaths") - F.col("prev.deaths")).alias("deathIncrease"),
    )


def state_snapshot(typed: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Result 3: per state, cumulative totals and death rate on one date."""
    return (
        reports_on_date(typed, day)
        .groupBy("state")
        .agg(F.sum("cases").alias("totalCases"), F.sum("deaths").alias("totalDeaths"))
        .select(
            _day(day).alias("date"),
            "state",
            "totalCases",
            "totalDeaths",
            half_up_ratio("totalDeaths", "totalCases").alias("deathRate"),
        )
    )


def state_day_totals(typed: DataFrame) -> DataFrame:
    """Cases and deaths summed per (date, state): dates x states rows.

    Daily totals and every day's state snapshot can be derived from it, so a
    report needing both scans the raw reports once.
    """
    return typed.groupBy("date", "state").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def daily_totals_from_states(by_state: DataFrame) -> DataFrame:
    """Result 1 from per-(date, state) sums (NULL when all of a date's values are NULL)."""
    return by_state.groupBy("date").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
    )


def snapshot_from_states(by_state: DataFrame, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Result 3 from per-(date, state) sums."""
    return by_state.where(F.col("date") == _day(day)).select(
        _day(day).alias("date"),
        "state",
        F.col("cases").alias("totalCases"),
        F.col("deaths").alias("totalDeaths"),
        half_up_ratio("deaths", "cases").alias("deathRate"),
    )


def national_death_rate(snapshot: DataFrame) -> DataFrame:
    """Summed deaths over summed cases across states, per date; not a mean of rates."""
    return (
        snapshot.groupBy("date")
        .agg(F.sum("totalDeaths").alias("d"), F.sum("totalCases").alias("c"))
        .select("date", half_up_ratio("d", "c").alias("deathRate"))
    )


def _top_states(snapshot: DataFrame, metric: str, highest: bool, k: int) -> DataFrame:
    # Sort plus limit plans as TakeOrderedAndProject: each partition keeps its
    # own k best rows, so only k rows per partition ever move.
    order = F.col(metric).desc_nulls_last() if highest else F.col(metric).asc_nulls_first()
    return (
        snapshot.orderBy(order, F.col("state").asc_nulls_first())
        .limit(k)
        .select("date", "state", metric)
    )


def most_cases(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Result 4: the k states with the most cases; NULL totals rank last."""
    return _top_states(snapshot, "totalCases", True, k)


def most_deaths(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Result 5: the k states with the most deaths; NULL totals rank last."""
    return _top_states(snapshot, "totalDeaths", True, k)


def fewest_cases(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Result 6: the k states with the fewest cases; NULL totals rank first."""
    return _top_states(snapshot, "totalCases", False, k)


def fewest_deaths(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Result 7: the k states with the fewest deaths; NULL totals rank first."""
    return _top_states(snapshot, "totalDeaths", False, k)


def death_rates(snapshot: DataFrame, label: str = NATIONAL_LABEL) -> DataFrame:
    """Result 8: the national row (sign 1) plus every state's row (sign 2).

    A plain union: the two branches differ in ``sign``, so a DISTINCT would
    only add a shuffle.
    """
    national = national_death_rate(snapshot).select(
        F.lit(1).alias("sign"), "date", F.lit(label).alias("state"), "deathRate"
    )
    states = snapshot.select(F.lit(2).alias("sign"), "date", "state", "deathRate")
    return national.unionByName(states)


def _previous_day_change(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, value on d minus value on d - 1 where both dates exist.

    ``df`` has one row per key and date. The lag over dates within a key is
    taken only when it is exactly the previous calendar day.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    return (
        df.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_cases", F.lag("cases").over(w))
        .withColumn("prev_deaths", F.lag("deaths").over(w))
        .where(F.col("prev_date") == F.date_sub(F.col("date"), 1))
        .select(
            *keys,
            "date",
            (F.col("cases") - F.col("prev_cases")).alias("caseIncrease"),
            (F.col("deaths") - F.col("prev_deaths")).alias("deathIncrease"),
        )
    )


def state_daily_increase(typed: DataFrame) -> DataFrame:
    """Per state, day-over-day change of cumulative totals.

    The partial aggregation to one row per (state, date) happens before the
    shuffle, so the window only sees states x days rows.
    """
    per_day = (
        typed.where(F.col("date").isNotNull() & F.col("state").isNotNull())
        .groupBy("state", "date")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )
    return _previous_day_change(per_day, ["state"])


def county_daily_increase(typed: DataFrame) -> DataFrame:
    """Per county (state, county), new cases and deaths against the previous day.

    Reports are summed per county and date before a county's days come together, so repeated
    rows never meet in one task, and a window partition is bounded by the number of report
    days.
    """
    per_day = (
        typed.where(
            F.col("date").isNotNull() & F.col("county").isNotNull() & F.col("state").isNotNull()
        )
        .groupBy("state", "county", "date")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )
    return _previous_day_change(per_day, ["state", "county"])


def carried_state_totals(typed: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per state and date, where a county that did not report keeps
    its last count.

    Reports without date, county or state are left out; spaces around names and their case do
    not matter. A county's count on a date is the largest one reported; cases and deaths are
    carried on their own. Every state has a row for each date on which any state reported, from
    its own first date on; NULL where none of its counties has a count so far.

    Counties are not written out for every date. Each reports only its changes; these are summed per
    state and date, and running sums over that small table give the totals.
    """

    def name(column: str) -> Column:
        return F.upper(F.trim(column)).alias(column)

    reports = typed.select("date", name("county"), name("state"), "cases", "deaths").where(
        "date is not null and county is not null and state is not null"
    )
    per_day = reports.groupBy("state", "county", "date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    earlier = Window.partitionBy("state", "county").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = []
    for count in ("cases", "deaths"):
        before = F.last(count, ignorenulls=True).over(earlier)
        changes.append((F.col(count) - F.coalesce(before, F.lit(0))).alias(count))
    by_state = per_day.select("state", "date", *changes).groupBy("state", "date").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    # Calendar days are few, so all of them fit in one value.
    days = reports.agg(F.collect_set("date").alias("days")).scalar()
    first = by_state.groupBy("state").agg(F.min("date").alias("first"))
    every = first.select("state", "first", days.alias("days")).select("state", "first", F.explode("days").alias("date")).where("date >= first")
    so_far = Window.partitionBy("state").orderBy("date")
    return every.join(by_state, ["state", "date"], "left").select(
        "state", "date", F.sum("cases").over(so_far).alias("cases"), F.sum("deaths").over(so_far).alias("deaths")
    )


def case_report_lines(raw: DataFrame) -> DataFrame:
    """Raw reports as headerless tab-separated lines of their five fields.

    NULL is written as an empty field; text is not quoted or trimmed.
    ``concat_ws`` would skip NULLs and shift the fields, so each is coalesced.
    """
    fields = ["report_date", "county", "state", "cases", "deaths"]
    return raw.select(
        F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in fields]).alias("value")
    )


# The same results as DuckDB SQL, over a view ``case_reports`` of the raw table.
# The rate is computed in exact integers, rounding half up.
TYPED_CASE_REPORTS_SQL = """
SELECT
  CASE WHEN regexp_full_match(report_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
       THEN try_strptime(report_date, '%Y/%m/%d')::DATE END AS date,
  county, state,
  TRY_CAST(trunc(TRY_CAST(cases AS DECIMAL(38, 10))) AS BIGINT) AS cases,
  TRY_CAST(trunc(TRY_CAST(deaths AS DECIMAL(38, 10))) AS BIGINT) AS deaths
FROM case_reports
"""

DAILY_TOTALS_SQL = f"""
SELECT date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM ({TYPED_CASE_REPORTS_SQL}) GROUP BY date
"""

DAILY_INCREASE_SQL = f"""
WITH t AS ({DAILY_TOTALS_SQL})
SELECT cur.date, cur.cases - prev.cases AS caseIncrease, cur.deaths - prev.deaths AS deathIncrease
FROM t cur JOIN t prev ON cur.date = prev.date + 1
"""

RATE_SQL = """CASE WHEN {c} <> 0 THEN sign({d}) * sign({c}) *
  ((abs({d})::HUGEINT * 20000 + abs({c})) // (2 * abs({c})))::DOUBLE / 10000 END"""

STATE_SNAPSHOT_SQL = f"""
SELECT DATE '{DEFAULT_DAY}' AS date, state,
  CAST(sum(cases) AS BIGINT) AS totalCases, CAST(sum(deaths) AS BIGINT) AS totalDeaths,
  {RATE_SQL.format(d="sum(deaths)", c="sum(cases)")} AS deathRate
FROM ({TYPED_CASE_REPORTS_SQL}) WHERE date = DATE '{DEFAULT_DAY}' GROUP BY state
"""

NATIONAL_DEATH_RATE_SQL = f"""
SELECT date, {RATE_SQL.format(d="sum(totalDeaths)", c="sum(totalCases)")} AS deathRate
FROM ({STATE_SNAPSHOT_SQL}) GROUP BY date
"""

MOST_CASES_SQL = f"""
SELECT date, state, totalCases FROM ({STATE_SNAPSHOT_SQL})
ORDER BY totalCases DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10
"""

MOST_DEATHS_SQL = f"""
SELECT date, state, totalDeaths FROM ({STATE_SNAPSHOT_SQL})
ORDER BY totalDeaths DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10
"""

FEWEST_CASES_SQL = f"""
SELECT date, state, totalCases FROM ({STATE_SNAPSHOT_SQL})
ORDER BY totalCases ASC NULLS FIRST, state ASC NULLS FIRST LIMIT 10
"""

FEWEST_DEATHS_SQL = f"""
SELECT date, state, totalDeaths FROM ({STATE_SNAPSHOT_SQL})
ORDER BY totalDeaths ASC NULLS FIRST, state ASC NULLS FIRST LIMIT 10
"""

DEATH_RATES_SQL = f"""
SELECT 1 AS sign, date, '{NATIONAL_LABEL}' AS state, deathRate FROM ({NATIONAL_DEATH_RATE_SQL})
UNION ALL
SELECT 2 AS sign, date, state, deathRate FROM ({STATE_SNAPSHOT_SQL})
"""

STATE_DAILY_INCREASE_SQL = f"""
WITH t AS (
  SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM ({TYPED_CASE_REPORTS_SQL}) WHERE date IS NOT NULL AND state IS NOT NULL
  GROUP BY state, date)
SELECT cur.state, cur.date, cur.cases - prev.cases AS caseIncrease,
  cur.deaths - prev.deaths AS deathIncrease
FROM t cur JOIN t prev ON cur.state = prev.state AND cur.date = prev.date + 1
"""

COUNTY_DAILY_INCREASE_SQL = f"""
WITH t AS (
  SELECT state, county, date, CAST(sum(cases) AS BIGINT) AS cases,
    CAST(sum(deaths) AS BIGINT) AS deaths
  FROM ({TYPED_CASE_REPORTS_SQL})
  WHERE date IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL
  GROUP BY state, county, date)
SELECT cur.state, cur.county, cur.date, cur.cases - prev.cases AS caseIncrease,
  cur.deaths - prev.deaths AS deathIncrease
FROM t cur JOIN t prev
  ON cur.state = prev.state AND cur.county = prev.county AND cur.date = prev.date + 1
"""

REPORTS_ON_DATE_SQL = f"""
SELECT * FROM ({TYPED_CASE_REPORTS_SQL}) WHERE date = DATE '{DEFAULT_DAY}'
"""

CASE_REPORT_LINES_SQL = """
SELECT concat_ws(chr(9), coalesce(report_date, ''), coalesce(county, ''), coalesce(state, ''),
  coalesce(cases, ''), coalesce(deaths, '')) AS value
FROM case_reports
"""

CARRIED_STATE_TOTALS_SQL = f"""
WITH reports AS (
  SELECT date, upper(trim(county, ' ')) AS county, upper(trim(state, ' ')) AS state, cases, deaths
  FROM ({TYPED_CASE_REPORTS_SQL}) WHERE date IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL),
per_day AS (
  SELECT state, county, date, max(cases) AS cases, max(deaths) AS deaths FROM reports GROUP BY ALL),
filled AS (
  SELECT c.state, d.date,
    last_value(p.cases IGNORE NULLS) OVER (PARTITION BY c.state, c.county ORDER BY d.date) AS cases,
    last_value(p.deaths IGNORE NULLS) OVER (PARTITION BY c.state, c.county ORDER BY d.date) AS deaths
  FROM (SELECT DISTINCT state, county FROM reports) c CROSS JOIN (SELECT DISTINCT date FROM reports) d
  LEFT JOIN per_day p ON p.state = c.state AND p.county = c.county AND p.date = d.date)
SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM filled JOIN (SELECT state, min(date) AS first FROM reports GROUP BY state) USING (state)
WHERE date >= first GROUP BY state, date
"""
