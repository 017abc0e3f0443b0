"""Words shared by the corpus operations: runs of characters other than white space."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: anything between spaces, tabs, line feeds, vertical tabs, form feeds, carriage returns.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A stored table: one Parquet file or a folder of part files."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def keeps_columns(*used: str):
    """For jobs on a table: show them only the columns they use, and let all others pass by in one struct.

    So no column of the caller can clash with a name inside the job. Columns named like one that the
    job adds are replaced.
    """

    def around(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(rows: DataFrame, *args, **options) -> DataFrame:
            others = [c for c in rows.columns if c not in used]
            if not others:
                return job(rows, *args, **options)
            own = [F.col(c) for c in rows.columns if c in used]
            done = job(rows.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")), *args, **options)
            found = [c for c in done.columns if c != "others"]
            names = [c for c in rows.columns if c in found or c in others] + [c for c in found if c not in rows.columns]
            return done.select(*[F.col(c if c in found else f"others.`{c}`").alias(c) for c in names])

        return run

    return around


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python at most ``rows`` at a time, which bounds a worker's memory.

    Holds for the session; a smaller setting stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)
