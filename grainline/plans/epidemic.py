"""Epidemic report jobs over a folder holding the ``case_reports`` table.

Each function takes the session and the folder of input tables and returns
the result as a DataFrame; :func:`epidemic_report` also writes the eight
results as JSON folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.operators import epidemic as ep
from grainline.session import scratch_path
from grainline.sources.files import read_lines, read_parquet_table, read_tsv, write_json, write_lines

RAW_SCHEMA = "report_date string, county string, state string, cases string, deaths string"


def typed_reports(spark: SparkSession, tables: str) -> DataFrame:
    return ep.parse_case_reports(read_parquet_table(spark, tables, "case_reports"))


def parse_case_reports(spark: SparkSession, tables: str) -> DataFrame:
    return typed_reports(spark, tables)


def reports_on_date(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY) -> DataFrame:
    return ep.reports_on_date(typed_reports(spark, tables), day)


def daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    return ep.daily_totals(typed_reports(spark, tables))


def daily_increase(spark: SparkSession, tables: str) -> DataFrame:
    return ep.daily_increase(ep.daily_totals(typed_reports(spark, tables)))


def state_snapshot(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY) -> DataFrame:
    return ep.state_snapshot(typed_reports(spark, tables), day)


def national_death_rate(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY) -> DataFrame:
    return ep.national_death_rate(state_snapshot(spark, tables, day))


def most_cases_states(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY, k: int = 10):
    return ep.most_cases(state_snapshot(spark, tables, day), k)


def most_deaths_states(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY, k: int = 10):
    return ep.most_deaths(state_snapshot(spark, tables, day), k)


def fewest_cases_states(spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY, k: int = 10):
    return ep.fewest_cases(state_snapshot(spark, tables, day), k)


def fewest_deaths_states(
    spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY, k: int = 10
) -> DataFrame:
    return ep.fewest_deaths(state_snapshot(spark, tables, day), k)


def death_rates_report(
    spark: SparkSession, tables: str, day: str = ep.DEFAULT_DAY, label: str = ep.NATIONAL_LABEL
) -> DataFrame:
    return ep.death_rates(state_snapshot(spark, tables, day), label)


def state_daily_increase(spark: SparkSession, tables: str) -> DataFrame:
    return ep.state_daily_increase(typed_reports(spark, tables))


def carried_state_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals per state and date in which counties that did not report keep their last count."""
    return ep.carried_state_totals(typed_reports(spark, tables))


def county_daily_increase(spark: SparkSession, tables: str) -> DataFrame:
    return ep.county_daily_increase(typed_reports(spark, tables))


def case_reports_to_tsv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write raw reports as headerless TSV text (the report job's input format).

    Returns the written lines read back from ``output`` (a fresh folder under
    the session's checkpoint folder when not given).
    """
    out = output or scratch_path(spark, "case-reports-tsv")
    write_lines(ep.case_report_lines(read_parquet_table(spark, tables, "case_reports")), out)
    return read_lines(spark, out, keep_carriage_returns=True)


def epidemic_report(spark: SparkSession, tables: str, output: str | None = None, **options) -> DataFrame:
    """The whole report from the stored table; ``options`` are those of :func:`write_report`."""
    return write_report(spark, typed_reports(spark, tables), output, **options)


def epidemic_report_from_text(
    spark: SparkSession, path: str, output: str | None = None, **options
) -> DataFrame:
    """The whole report from headerless tab-separated text files at ``path``."""
    raw = read_tsv(spark, path, RAW_SCHEMA)
    return write_report(spark, ep.parse_case_reports(raw), output, **options)


def write_report(
    spark: SparkSession,
    reports: DataFrame,
    output: str | None = None,
    day: str = ep.DEFAULT_DAY,
    k: int = 10,
    label: str = ep.NATIONAL_LABEL,
) -> DataFrame:
    """Write the eight results of typed reports as JSON folders.

    ``<output>/result1`` .. ``result8`` each hold one ordered JSON file (the
    results are one row per date or state, so one file is small). Writing
    fails if a folder already exists. All eight results derive from one
    aggregate of cases and deaths per (date, state), computed in a single
    scan of the raw reports and checkpointed to the shared checkpoint folder
    (dates x states rows), so the raw input is read once and later results
    do not replay its lineage. Returns every written row, tagged by result
    number, read back from the folders.
    """
    out = output or scratch_path(spark, "epidemic-report")
    by_state = ep.state_day_totals(reports).checkpoint(eager=True)
    totals = ep.daily_totals_from_states(by_state)
    snapshot = ep.snapshot_from_states(by_state, day)

    results: list[tuple[int, DataFrame, list]] = [
        (1, totals, [F.col("date")]),
        (2, ep.daily_increase(totals), [F.col("date")]),
        (3, snapshot, [F.col("totalCases"), F.col("state")]),
        (4, ep.most_cases(snapshot, k), [F.col("totalCases").desc_nulls_last(), F.col("state")]),
        (5, ep.most_deaths(snapshot, k), [F.col("totalDeaths").desc_nulls_last(), F.col("state")]),
        (6, ep.fewest_cases(snapshot, k), [F.col("totalCases").asc_nulls_first(), F.col("state")]),
        (7, ep.fewest_deaths(snapshot, k), [F.col("totalDeaths").asc_nulls_first(), F.col("state")]),
        (8, ep.death_rates(snapshot, label), [F.col("sign"), F.col("deathRate"), F.col("state")]),
    ]
    for number, df, order in results:
        write_json(df, f"{out}/result{number}", order=order, files=1)

    def back(number: int, schema: str) -> DataFrame:
        return spark.read.schema(schema).json(f"{out}/result{number}")

    tagged = [
        back(1, "date date, cases bigint, deaths bigint").select(
            F.lit(1).alias("result"), F.lit(None).cast("int").alias("sign"), "date",
            F.lit(None).cast("string").alias("state"), "cases", "deaths",
            F.lit(None).cast("double").alias("death_rate"),
        ),
        back(2, "date date, caseIncrease bigint, deathIncrease bigint").select(
            F.lit(2).alias("result"), F.lit(None).cast("int").alias("sign"), "date",
            F.lit(None).cast("string").alias("state"), F.col("caseIncrease").alias("cases"),
            F.col("deathIncrease").alias("deaths"), F.lit(None).cast("double").alias("death_rate"),
        ),
        back(3, "date date, state string, totalCases bigint, totalDeaths bigint, deathRate double")
        .select(
            F.lit(3).alias("result"), F.lit(None).cast("int").alias("sign"), "date", "state",
            F.col("totalCases").alias("cases"), F.col("totalDeaths").alias("deaths"),
            F.col("deathRate").alias("death_rate"),
        ),
    ]
    for number, metric in ((4, "totalCases"), (5, "totalDeaths"), (6, "totalCases"), (7, "totalDeaths")):
        df = back(number, f"date date, state string, {metric} bigint")
        cases = F.col(metric) if metric == "totalCases" else F.lit(None).cast("bigint")
        deaths = F.col(metric) if metric == "totalDeaths" else F.lit(None).cast("bigint")
        tagged.append(
            df.select(
                F.lit(number).alias("result"), F.lit(None).cast("int").alias("sign"), "date",
                "state", cases.alias("cases"), deaths.alias("deaths"),
                F.lit(None).cast("double").alias("death_rate"),
            )
        )
    tagged.append(
        back(8, "sign int, date date, state string, deathRate double").select(
            F.lit(8).alias("result"), "sign", "date", "state",
            F.lit(None).cast("bigint").alias("cases"), F.lit(None).cast("bigint").alias("deaths"),
            F.col("deathRate").alias("death_rate"),
        )
    )
    report = tagged[0]
    for df in tagged[1:]:
        report = report.unionByName(df)
    return report
