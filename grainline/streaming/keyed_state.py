"""Keyed state across micro-batches: means of every n consecutive values per
key, and running folds (sum, minimum, arg-minimum, integer mean) per key.

Each micro-batch carries on from a few values per key that the one before it left: those of an
unfinished group, or what a fold has reached. Within a micro-batch the batch operators do the work in
blocks of the order column. The result does not depend on where batches are cut as long as each key's
records arrive in order across batches (the usual guarantee of a keyed, partitioned source). What is carried
is written per batch, so a batch that is repeated after a stop starts from the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from grainline.operators import keyed as kd
from grainline.streaming import common, newest

MEANS = "key bigint, seq bigint, average bigint"


def group_means(values: DataFrame, path: str, n: int = 2) -> DataStreamWriter:
    """Sink for the truncated mean of every ``n`` consecutive values per key: rows
    (key, seq of the group's last row, average) go to ``<path>/batch=<id>``.

    A micro-batch is cut into blocks of ``seq``, so a key holding most rows is spread
    over many tasks. The values of unfinished groups, fewer than ``n`` per key, go to
    ``<path>-open/<id>`` and join the next micro-batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("key", "seq", "value")
        if batch_id:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{path}-open/{batch_id - 1}"))
        rows = rows.persist()
        try:
            kd.count_window_average(rows, n=n).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            means = spark.read.schema(MEANS).parquet(f"{path}/batch={batch_id}")
            done = means.groupBy("key").agg(F.max("seq").alias("done"))
            unfinished = rows.join(done, "key", "left").where("done is null or seq > done")
            unfinished.select(*rows.columns).write.mode("overwrite").parquet(f"{path}-open/{batch_id}")
        finally:
            rows.unpersist()

    return values.writeStream.foreachBatch(write_batch)


#: Per fold: the batch operator, and which of its output columns carry on as order and value.
FOLDS = {
    "sum": (kd.running_sum, "seq", "running_sum"),
    "min": (kd.running_min, "seq", "running_min"),
    "min_by": (kd.running_min_by, "min_seq", "min_value"),
    "reduce": (kd.running_reduce, "seq", "value"),
}
STATE = "key bigint, seq bigint, value bigint, batch_no bigint"


def running_fold(values: DataFrame, kind: str, path: str, block_size: int = kd.DEFAULT_BLOCK) -> DataStreamWriter:
    """Sink for a running fold per key, one row per record: ``kind`` is sum, min, min_by or reduce
    (the truncated integer mean of state and value). Rows go to ``<path>/batch=<id>``.

    What a key has reached so far enters the next micro-batch as one record before its new ones, and the
    batch operator does the rest in blocks of ``seq``, so no task holds all rows of a key. The
    states are kept in ``<path>-state``.
    """
    operator, order, value = FOLDS[kind]
    state = f"{path}-state"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("key", "seq", "value").persist()
        try:
            known = rows.limit(0)
            if batch_id:
                known = newest.current_rows(spark, state, STATE, ["key"], ["batch_no"], before=batch_id)
                known = known.join(rows.select("key").distinct(), "key", "left_semi").select(*rows.columns)
            known = known.persist()
            folded = operator(rows.unionByName(known), block_size=block_size)
            folded.join(known, ["key", "seq"], "left_anti").write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            written = spark.read.schema(folded.schema).parquet(f"{path}/batch={batch_id}")
            reached = F.max_by(F.struct(F.col(order).alias("seq"), F.col(value).alias("value")), "seq").alias("reached")
            last = written.groupBy("key").agg(reached).select("key", "reached.*", F.lit(batch_id).cast("long").alias("batch_no"))
            newest.apply_batch(last, batch_id, state, ["key"], ["batch_no"])
            known.unpersist()
        finally:
            rows.unpersist()

    return values.writeStream.foreachBatch(write_batch)


def run_running_fold(
    spark: SparkSession,
    values: DataFrame,
    kind: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
    block_size: int = kd.DEFAULT_BLOCK,
) -> DataFrame:
    """Run a streaming running fold (see :func:`running_fold`) and return all rows so far."""
    query = common.run(running_fold(values, kind, output, block_size), checkpoint, every)
    if every is not None:
        common.drain(query)
    return spark.read.parquet(output).drop("batch")


def run_count_window_average(
    spark: SparkSession,
    values: DataFrame,
    output: str,
    checkpoint: str,
    n: int = 2,
    every: str | None = None,
) -> DataFrame:
    """Write the means of every ``n`` values to ``output`` and return all so far.

    Run again on the same checkpoint to resume after the last committed batch.
    """
    query = common.run(group_means(values, output, n), checkpoint, every)
    if every is not None:
        common.drain(query)
    return spark.read.schema(MEANS).parquet(output).select("key", "seq", "average")
