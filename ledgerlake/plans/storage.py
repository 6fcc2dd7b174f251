"""Writing warehouse tables and keeping their profile.

Tables are written as Parquet under a warehouse root.  Facts are partitioned
by transaction day and written with dynamic partition overwrite, so a
re-run replaces only the days it writes; account and client tables are
partitioned by expiry band.  The profile table keeps one row per table
(row count, stored bytes, last operation and its time) and is upserted by
table name after each write.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

PROFILE_SCHEMA = ("table_name string, count_rows bigint, size_t bigint, operation string, "
                  "date_last_operation timestamp_ntz")


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    path = os.path.join(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def measure(spark: SparkSession, path: str) -> tuple[int, int]:
    """(rows, stored bytes) of a written table, from the Parquet footers and file metadata."""
    df = spark.read.parquet(path)
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    row = (files.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"))
           .agg(F.sum("n").alias("rows"), F.sum("s").alias("bytes")).first())
    return int(row["rows"] or 0), int(row["bytes"] or 0)


def upsert_profile(spark: SparkSession, profile_path: str, rows: list[tuple]) -> DataFrame:
    """Replace the profile rows of the given tables, keep the others; returns the new profile."""
    new = spark.createDataFrame(rows, PROFILE_SCHEMA)
    try:
        old = spark.read.parquet(profile_path)
        merged = old.join(new.select("table_name"), "table_name", "left_anti").unionByName(new)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        merged = new
    # Written to a new folder and then read: the old profile is an input of the new one.
    target = f"{profile_path}.next"
    merged.write.mode("overwrite").parquet(target)
    fresh = spark.read.parquet(target)
    fresh.write.mode("overwrite").parquet(profile_path)
    return spark.read.parquet(profile_path)


def write_and_profile(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[str] | None]],
                      op_time: dt.datetime, operation: str = "overwrite") -> DataFrame:
    """Write each table, then upsert its profile row."""
    rows = []
    for name, (df, parts) in tables.items():
        path = write_table(df, root, name, parts)
        count, size = measure(spark, path)
        rows.append((name, count, size, operation, op_time))
    return upsert_profile(spark, os.path.join(root, "meta_table"), rows)


def store_by_day(facts: DataFrame, path: str, *outer: str) -> DataFrame:
    """Write facts into a folder per transaction day, below one per ``outer`` column, and read them back.

    Rows are gathered by folder, and a large day is divided among several tasks.
    """
    folders = [*outer, "trans_day"]
    dated = facts.withColumn("trans_day", F.to_date("trans_date"))
    dated.hint("rebalance", *folders).write.partitionBy(*folders).parquet(path)
    return facts.sparkSession.read.schema(dated.schema).parquet(path)
