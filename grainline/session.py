"""Session helpers: where jobs put scratch output and checkpoints.

On a cluster every executor must see intermediate folders, so scratch space is
taken under the session's ``spark.checkpoint.dir`` (a shared file system). A
caller that has no such setting (a laptop, a test) passes a local fallback,
which is installed only when the session has none.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a random application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Return the shared checkpoint folder, installing ``fallback`` if unset."""
    root = checkpoint_root(spark)
    if root is None:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback.rstrip("/")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a shared folder for their "
            "outputs and checkpoints"
        )
    return f"{root}/grainline/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage, so later jobs neither repeat the work nor lose it with an
    executor, and tells the planner the table's true size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (once per application)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    above = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="grainline-pkg-"), "grainline")
    sc.addPyFile(shutil.make_archive(target, "zip", above, "grainline"))
    _SHIPPED.add(sc.applicationId)
