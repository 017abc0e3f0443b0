"""Streaming word counts in tumbling windows of event or arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.functions.text import word_array
from grainline.streaming import common

WINDOW_KEYS = ["window_start", "word"]


def windowed_word_count(
    lines: DataFrame,
    ts: str = "sent_at",
    size: str = "5 seconds",
    delay: str | None = "3 minutes",
    value: str = "value",
) -> DataFrame:
    """Words of each line counted per tumbling window of ``ts`` (aligned to the epoch).

    With ``delay`` a watermark trails the greatest event time seen by that
    much: window state is dropped once the watermark passes the window's end,
    and lines for such windows are ignored. Works on tables and streams.
    """
    source = lines.withWatermark(ts, delay) if delay and lines.isStreaming else lines
    words = source.select(
        F.window(ts, size).alias("w"), F.explode(word_array(value)).alias("word")
    )
    return (
        words.groupBy("w", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "word",
            "count",
        )
    )


def arrival_word_count(
    lines: DataFrame, arrival: str = "received_at", size: str = "5 seconds", value: str = "value"
) -> DataFrame:
    """Word counts per tumbling window of arrival time.

    Arrival time is a column stamped when the line was received (the broker
    timestamp on a Kafka source, or ``current_timestamp()`` added on
    arrival), so results are reproducible.
    """
    return windowed_word_count(lines, ts=arrival, size=size, delay=None, value=value)


def run_arrival_word_count(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Count a stream of lines by arrival time and return the counts so far.

    Files and topic partitions may arrive with overlapping times, so each
    micro-batch stores counts of its own and reading adds them up: no line is
    dropped and no state is kept.
    """
    query = common.run(common.batch_log(lines, output, arrival_word_count), checkpoint, every)
    if every is not None:
        common.drain(query)
    parts = spark.read.parquet(output)
    return parts.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def run_word_count(
    spark: SparkSession,
    counts: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming word count into an upsert log and return its current state.

    Update mode emits a window's count whenever it changes, so windows still
    open when the input ends are in the output too. Called again on the same
    checkpoint, it resumes after the last committed batch.
    """
    common.use_rocksdb_state(spark)
    query = common.run(common.upsert_log(counts, output), checkpoint, every)
    if every is not None:
        common.drain(query)
    return common.read_upsert_log(spark, output, WINDOW_KEYS)


# The same results as DuckDB SQL, over a view ``text_lines``; every line counted.
WINDOWED_WORD_COUNT_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, sent_at::TIMESTAMP)::TIMESTAMPTZ AS window_start,
  (time_bucket(INTERVAL 5 SECOND, sent_at::TIMESTAMP) + INTERVAL 5 SECOND)::TIMESTAMPTZ AS window_end,
  word, count(*) AS count
FROM (SELECT sent_at, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY ALL
"""

ARRIVAL_WORD_COUNT_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, received_at::TIMESTAMP)::TIMESTAMPTZ AS window_start,
  (time_bucket(INTERVAL 5 SECOND, received_at::TIMESTAMP) + INTERVAL 5 SECOND)::TIMESTAMPTZ AS window_end,
  word, count(*) AS count
FROM (SELECT received_at, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word
      FROM text_lines)
GROUP BY ALL
"""
