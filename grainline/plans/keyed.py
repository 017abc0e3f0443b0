"""Per-key scans over a folder holding the ``keyed_values`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainline.operators import keyed as kd
from grainline.sources.files import read_parquet_table


def keyed_values(spark: SparkSession, tables: str) -> DataFrame:
    return read_parquet_table(spark, tables, "keyed_values")


def running_sum(spark: SparkSession, tables: str) -> DataFrame:
    return kd.running_sum(keyed_values(spark, tables))


def running_min(spark: SparkSession, tables: str) -> DataFrame:
    return kd.running_min(keyed_values(spark, tables))


def running_min_by(spark: SparkSession, tables: str) -> DataFrame:
    return kd.running_min_by(keyed_values(spark, tables))


def running_reduce(spark: SparkSession, tables: str) -> DataFrame:
    return kd.running_reduce(keyed_values(spark, tables))


def count_window_average_batch(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    return kd.count_window_average(keyed_values(spark, tables), n=n)
