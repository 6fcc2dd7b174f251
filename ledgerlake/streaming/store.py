"""Batch-addressed tables for exactly-once ``foreachBatch`` sinks.

Every micro-batch writes its rows under ``batch_id=<id>`` with dynamic
partition overwrite, so a batch that is re-run after a failure replaces its
own output instead of adding to it.  Structured Streaming records a batch as
done only after ``foreachBatch`` returns, so together with the offsets in the
checkpoint every input row ends up in the sink exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) the rows of one batch under ``batch_id=<id>``, then mark it committed."""
    target = f"{path}/batch_id={batch_id}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    fs, hpath, jvm = _fs(df.sparkSession, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), True).close()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches whose write finished (their folder has the commit marker)."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, path: str, before: int | None = None,
                 only: int | None = None) -> DataFrame | None:
    """Rows of the committed batches (optionally only those before ``before``, or one batch)."""
    ids = [b for b in committed_batches(spark, path)
           if (before is None or b < before) and (only is None or b == only)]
    if not ids:
        return None
    paths = [f"{path}/batch_id={b}" for b in ids]
    try:
        return spark.read.option("basePath", path).parquet(*paths)
    except Exception as exc:  # every chosen batch was empty and partitioned: no file carries a schema
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_batch(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The snapshot written by the latest committed batch before ``before`` (for state tables)."""
    ids = [b for b in committed_batches(spark, path) if b < before]
    if not ids:
        return None
    return spark.read.parquet(f"{path}/batch_id={ids[-1]}")


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
