"""Surrogate keys: consecutive integers in a fixed order, computed in parallel.

A global ``row_number()`` would move every row into one task.  Instead the
rows are range-partitioned on the ordering columns and sorted inside each
partition; each row's position within its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, position in
the lower 33 bits), and a prefix sum over the per-partition counts (one row
per partition, broadcast) turns positions into global ranks.  The ranged rows
are checkpointed first: range bounds are sampled, so the counts and the rows
must come from the same materialisation.  The resulting key equals
``start + row_number() over (order by ...)`` whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.session import checkpoint

_POSITION_BITS = 33


def assign_keys(df: DataFrame, order_cols: list[str], key_col: str, start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... following ``order_cols`` (which must be unique)."""
    ranged = (df.repartitionByRange(*([num_partitions] if num_partitions else []), *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)))
    ranged = checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    return (ranged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(key_col, (F.lit(start) + F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest existing key (0 for an empty table); one value reaches the driver."""
    value = df.agg(F.max(key_col).alias("m")).first()["m"]
    return int(value) if value is not None else 0
