"""Retail jobs over a folder holding the ``retail_lines`` table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grainline.operators import baskets
from grainline.operators import retail as rt
from grainline.session import scratch_path
from grainline.sources.files import read_csv, read_parquet_table, write_csv, write_json


def retail_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet_table(spark, tables, "retail_lines")


def clean_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return rt.clean_transactions(retail_lines(spark, tables))


def cleaning_counts(spark: SparkSession, tables: str) -> DataFrame:
    return rt.cleaning_counts(retail_lines(spark, tables))


def customers_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return rt.customers_by_country(clean_transactions(spark, tables))


def approx_customers_by_country(spark: SparkSession, tables: str) -> DataFrame:
    return rt.approx_customers_by_country(clean_transactions(spark, tables))


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Sales, cancellations and net per country and month over cleaned lines."""
    return rt.monthly_revenue(clean_transactions(spark, tables))


def customer_rfm(spark: SparkSession, tables: str) -> DataFrame:
    """Recency, invoices and revenue per customer with scores from 1 to 5."""
    return rt.customer_rfm(clean_transactions(spark, tables))


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each month's newcomers buy again later."""
    return rt.customer_cohorts(clean_transactions(spark, tables))


def returned_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Returned units traced to the invoices on which they were bought."""
    return rt.returned_purchases(clean_transactions(spark, tables))


def products_bought_together(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that often share an invoice, with their lift."""
    return baskets.products_bought_together(retail_lines(spark, tables), min_share)


class CleaningRun(NamedTuple):
    clean: DataFrame
    counts: DataFrame
    clean_path: str
    counts_path: str


def run_retail_cleaning(spark: SparkSession, lines: DataFrame, output: str) -> CleaningRun:
    """Write the cleaned lines as CSV (header, untrimmed) and the counts as JSON.

    ``<output>/clean`` and ``<output>/counts`` must not exist. Lines are counted
    while they are written. The returned frames read the written files back.
    """
    clean_path, counts_path = f"{output}/clean", f"{output}/counts"
    every, kept = Observation(), Observation()
    clean = rt.clean_transactions(lines.observe(every, F.count(F.lit(1)).alias("n")))
    write_csv(clean.observe(kept, F.count(F.lit(1)).alias("n")), clean_path)
    counts = spark.range(1).select(
        F.lit(every.get["n"]).alias("total_rows"), F.lit(kept.get["n"]).alias("clean_rows")
    )
    write_json(counts, counts_path, files=1)
    return CleaningRun(
        clean=read_csv(spark, clean_path, rt.RETAIL_SCHEMA),
        counts=spark.read.schema("total_rows bigint, clean_rows bigint").json(counts_path),
        clean_path=clean_path,
        counts_path=counts_path,
    )


def retail_cleaning(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Whole cleaning job; returns the cleaned rows as written to CSV."""
    out = output or scratch_path(spark, "retail-cleaning")
    return run_retail_cleaning(spark, retail_lines(spark, tables), out).clean


def top_countries(
    spark: SparkSession, tables: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Whole analysis job: clean to CSV, read the CSV back, rank countries."""
    out = output or scratch_path(spark, "retail-top-countries")
    run = run_retail_cleaning(spark, retail_lines(spark, tables), out)
    return rt.top_countries(rt.customers_by_country(run.clean), k)
