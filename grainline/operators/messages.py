"""Message-broker records: decoding student and metric JSON, simple record
transforms, windowed metric statistics and per-window record batches.

All transforms are stateless column work and run unchanged on a table of
records or on a stream of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainline.functions.records import decode_json, encode_json

POSITION = ("topic", "kafka_partition", "kafka_offset")
STUDENT_FIELDS = {"id": "int", "name": "string", "password": "string", "age": "int"}
STUDENT_COLUMNS = [*POSITION, "id", "name", "password", "age"]
METRIC_FIELDS = {
    "name": "string",
    "timestamp": "bigint",
    "fields": "map<string,double>",
    "tags": "map<string,string>",
}
#: First and last millisecond, from 1970, of the years 1 to 9999.
YEARS = (-62_135_596_800_000, 253_402_300_799_999)


def decode_students(messages: DataFrame) -> DataFrame:
    """Student JSON to typed id, name, password, age, keeping the record position.

    A field of the wrong JSON type is NULL on its own; text that is not one
    JSON object is kept in ``corrupt`` with every field NULL.
    """
    return decode_json(messages, "value", STUDENT_FIELDS, keep=POSITION)


def decode_metrics(messages: DataFrame) -> DataFrame:
    """Metric JSON to name, millisecond timestamp, field map and tag map.

    A quoted or null field value gives a NULL entry in the field map; a quoted
    timestamp gives a NULL timestamp; corrupt text is kept in ``corrupt``.
    """
    return decode_json(messages, "value", METRIC_FIELDS, keep=POSITION)


def decode_metrics_with_time(messages: DataFrame) -> DataFrame:
    """As :func:`decode_metrics`, also keeping the broker time ``kafka_ts``."""
    return decode_json(messages, "value", METRIC_FIELDS, keep=(*POSITION, "kafka_ts"))


def shift_age(decoded: DataFrame, by: int = 5) -> DataFrame:
    """Each record with its age raised by ``by`` (NULL stays NULL, as does an overflow)."""
    return decoded.select(
        *POSITION, "id", "name", "password", F.try_add("age", F.lit(by)).alias("age")
    )


def keep_above(decoded: DataFrame, bound: int = 96) -> DataFrame:
    """Records whose id is not NULL and strictly greater than ``bound``."""
    return decoded.where(F.col("id") > F.lit(bound)).select(*STUDENT_COLUMNS)


def keep_even(decoded: DataFrame) -> DataFrame:
    """Records whose id is even (0 and negative even ids included)."""
    return decoded.where(F.pmod(F.col("id"), F.lit(2)) == 0).select(*STUDENT_COLUMNS)


def valid_records(decoded: DataFrame) -> DataFrame:
    """Records whose message was neither NULL nor corrupt.

    A NULL message decodes to a NULL ``corrupt`` too, so the decoded fields
    alone cannot tell it from a valid one; callers keep ``value`` to decide.
    """
    return decoded.where(F.col("value").isNotNull() & F.col("corrupt").isNull())


def decode_students_with_value(messages: DataFrame) -> DataFrame:
    """As :func:`decode_students`, also keeping ``value`` and ``kafka_ts``."""
    return decode_json(
        messages, "value", STUDENT_FIELDS, keep=(*POSITION, "kafka_ts", "value")
    )


def student_messages_out(decoded: DataFrame) -> DataFrame:
    """Valid decoded records as publishable messages: NULL key, JSON value.

    NULL fields are left out of the JSON; text keeps standard escaping and
    Unicode.
    """
    return decoded.select(
        F.lit(None).cast("string").alias("key"),
        encode_json("id", "name", "password", "age").alias("value"),
    )


def metric_messages_out(points: DataFrame) -> DataFrame:
    """Metric points as publishable messages: NULL key, JSON value of name, timestamp, tags and fields.

    JSON has no NaN or infinity, so such fields become null; an empty map is ``{}``.
    """

    def finite(_name: Column, x: Column) -> Column:
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)

    fields = F.transform_values("fields", finite)
    return points.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct("name", "timestamp", "tags", fields.alias("fields"))).alias("value"),
    )


def union_topics(*decoded: DataFrame) -> DataFrame:
    """Several decoded record streams of one type as one, duplicates kept."""
    out = decoded[0].select(*STUDENT_COLUMNS)
    for df in decoded[1:]:
        out = out.unionByName(df.select(*STUDENT_COLUMNS))
    return out


def metric_points(decoded: DataFrame) -> DataFrame:
    """One row per (record, field) with a non-NULL value, a host tag and a time
    within the years 1 to 9999.

    The record condition goes into the explode (a NULL map explodes to no
    rows) rather than into a filter: a filter would be pushed below the
    decoding projection and parse every message a second time.
    """
    in_years = F.col("timestamp").between(*YEARS)
    usable = (
        F.col("name").isNotNull()
        & in_years
        & F.col("tags")["host_ip"].isNotNull()
    )
    return decoded.select(
        "name",
        F.col("tags")["host_ip"].alias("host_ip"),
        F.timestamp_millis(F.when(in_years, F.col("timestamp"))).alias("metric_time"),
        F.explode(F.when(usable, F.col("fields"))).alias("field", "v"),
    ).where(F.col("v").isNotNull())


def metric_minute_stats(decoded: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per window of metric time, name, host and field: points, mean, min, max.

    Windows are tumbling and aligned to the epoch.
    """
    return window_stats(metric_points(decoded), size)


def window_stats(points: DataFrame, size: str = "1 minute") -> DataFrame:
    """Statistics of metric points per tumbling window, name, host and field."""
    return (
        points.groupBy(F.window("metric_time", size).alias("w"), "name", "host_ip", "field")
        .agg(
            F.count("v").alias("points"),
            F.avg("v").alias("avg_value"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "name",
            "host_ip",
            "field",
            "points",
            "avg_value",
            "min_value",
            "max_value",
        )
    )


def host_outliers(stats: DataFrame, limit: float = 3.0) -> DataFrame:
    """Minutes in which a host's field strays from its usual value.

    ``stats`` holds one row per minute (see :func:`metric_minute_stats`). A minute is
    returned when its mean lies more than ``limit`` sample standard deviations from
    the mean of the minute means of the same UTC hour. Hours with one minute or with
    equal values have no outliers. An hour has at most 60 rows, so no group grows.
    """
    hour = Window.partitionBy("name", "host_ip", "field", F.floor(F.unix_seconds("window_start") / 3600))
    v = F.col("avg_value")
    rated = stats.select(
        "window_start",
        "name",
        "host_ip",
        "field",
        "avg_value",
        F.avg(v).over(hour).alias("hour_mean"),
        F.stddev_samp(v).over(hour).alias("hour_deviation"),
        (F.min(v).over(hour) < F.max(v).over(hour)).alias("varies"),
    )
    far = F.abs(v - F.col("hour_mean")) > limit * F.col("hour_deviation")
    return rated.where(F.col("varies") & far).drop("varies")


def window_batches(
    records: DataFrame, ts: str = "kafka_ts", size: str = "1 minute", buckets: int | None = None
) -> DataFrame:
    """All records of each tumbling window as one ordered list with its count.

    The list is ordered by (topic, partition, offset). Partial aggregation
    builds per-task lists before the shuffle. One window's list is one row,
    so a window must fit in a row; with ``buckets`` each window is split by a
    hash of the record position into up to that many rows (a ``bucket``
    column is added), which bounds the row size for busy windows.
    """
    record = F.struct(
        *[F.col(c) for c in POSITION],
        F.col("id"),
        F.col("name"),
        F.col("password"),
        F.col("age"),
    )
    keys = [F.window(ts, size).alias("w")]
    if buckets:
        keys.append(F.pmod(F.xxhash64(*POSITION), F.lit(int(buckets))).alias("bucket"))
    out = (
        records.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"), F.collect_list(record).alias("__recs"))
    )
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *(["bucket"] if buckets else []),
        "record_count",
        F.transform(
            F.sort_array("__recs"),
            lambda r: F.struct(
                r["id"].alias("id"),
                r["name"].alias("name"),
                r["password"].alias("password"),
                r["age"].alias("age"),
            ),
        ).alias("records"),
    )


def window_join(
    left: DataFrame, right: DataFrame, ts: str = "kafka_ts", size: str = "5 seconds"
) -> DataFrame:
    """Pairs of left and right records with equal id in the same tumbling window.

    An equi-join on (id, window start): both sides shuffle on the pair, so a
    frequent id is split by window. Works on tables and, with watermarks on
    both sides, on streams.
    """
    a = left.where(F.col("id").isNotNull()).select(
        F.window(ts, size).alias("w"),
        F.col("id"),
        F.col("kafka_partition").alias("a_partition"),
        F.col("kafka_offset").alias("a_offset"),
    )
    b = right.where(F.col("id").isNotNull()).select(
        F.window(ts, size).alias("w"),
        F.col("id"),
        F.col("kafka_partition").alias("b_partition"),
        F.col("kafka_offset").alias("b_offset"),
    )
    return a.join(b, ["w", "id"]).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "id",
        "a_partition",
        "a_offset",
        "b_partition",
        "b_offset",
    )
