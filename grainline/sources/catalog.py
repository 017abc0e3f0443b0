"""Warehouse tables through the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table (Hive metastore when the session
    has Hive support, otherwise the session catalog)."""
    return spark.table(name)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Save a DataFrame as a catalog table (Parquet files under the warehouse)."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
