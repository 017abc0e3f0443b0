"""A table with one current row per key, kept up to date by micro-batches.

Which row of a key is current depends on the rows alone (the greatest ``order`` wins), not on when
they came. So the table is the same whatever the arrival order, however the stream is cut, and also if a
batch is applied twice.

Each micro-batch adds a small folder with its own newest rows. From time to time a batch writes
the whole table instead, and readers start from the latest of those. Older folders are not
read any more and may be removed by the store's own clean-up rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE_EVERY = 50


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` of each key, with all its columns."""
    rest = [c for c in rows.columns if c not in keys]
    last = F.max_by(F.struct(*rest), F.struct(*order))
    return rows.groupBy(*keys).agg(last.alias("__row")).select(
        *[F.col(c) if c in keys else F.col(f"__row.`{c}`") for c in rows.columns]
    )


def current_rows(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    order: Sequence[str],
    before: int | None = None,
) -> DataFrame:
    """The table at ``path``, or as it was before batch ``before``."""
    log = spark.read.schema(schema).parquet(path)
    if before is not None:
        log = log.where(F.col("batch") < before)
    # Both columns are folder names, so no rows are read for this.
    start = log.where("whole = 1").agg(F.max("batch")).first()[0]
    if start is not None:
        log = log.where(F.col("batch") >= start)
    return newest(log.drop("whole", "batch"), keys, order)


def apply_batch(
    rows: DataFrame,
    batch_id: int,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    merge_every: int = MERGE_EVERY,
) -> None:
    """Merge the rows of micro-batch ``batch_id`` into the table at ``path``.

    Rows need a key. A batch applied again replaces what it wrote before.
    """
    whole = batch_id > 0 and batch_id % merge_every == 0
    if whole:
        rows = rows.unionByName(current_rows(rows.sparkSession, path, rows.schema, keys, order, before=batch_id))
    newest(rows, keys, order).write.mode("overwrite").parquet(f"{path}/whole={int(whole)}/batch={batch_id}")
