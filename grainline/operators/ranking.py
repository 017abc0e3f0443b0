"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainline.session import materialized


def with_score(df: DataFrame, column: str, score: str, top: int = 5) -> DataFrame:
    """Add ``score``: ``top`` times the share of rows whose ``column`` is at most this row's, rounded up.

    The highest value scores ``top``; equal values score the same, NULL is the lowest value, and
    the share is an exact ratio. Rows are counted per distinct value, the values are dealt by
    ranges, and each range adds up its own counts to what the ranges before it hold. What one task
    sees whole is a range, and the list of all ranges (one row for each).
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    # Written, so that every value keeps the range that it was dealt to.
    ranges = materialized(
        counts.repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("range")), "value-ranges"
    )
    sizes = ranges.groupBy("range").agg(F.sum("n").alias("size"))
    every = Window.orderBy("range")
    before = sizes.select(
        "range",
        (F.sum("size").over(every) - F.col("size")).alias("before"),
        F.sum("size").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    scores = (
        ranges.join(before, "range")
        .select("value", "total", upto.alias("upto"))
        .select("value", F.expr(f"CAST(({int(top)} * upto + total - 1) DIV total AS INT)").alias(score))
    )
    return df.join(scores, df[column].eqNullSafe(scores["value"])).select(*[df[f"`{c}`"] for c in df.columns if c != score], score)
