"""Per-card time series split into time buckets, so one hot card never fills one task.

A window partitioned by card alone sends all of a card's rows to one task; a
card with a third of all rows would stall the stage.  These helpers partition
by (card, time bucket) instead and still give exact results:

* :func:`with_halo` copies the rows that lie within ``halo`` before a bucket's
  start into that bucket, flagged ``_halo``.  Any rule that looks back less
  than ``halo`` (a pair under an hour apart, three declines within twenty
  minutes, a burst within ten minutes) sees every row it needs inside the
  bucket; only non-halo rows are reported.
* :func:`carry_previous` gives each row the values of its card's previous row
  however far back it lies: within a bucket by ``lag``, and for a bucket's
  first row from the last row of the nearest earlier non-empty bucket, found
  on per-bucket aggregates (one row per card and bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.time import epoch_micros, hours

BUCKET = "_bucket"
HALO = "_halo"


def bucket_of(ts: str, bucket_us: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_us)).cast("long")


def default_bucket(halo_us: int) -> int:
    """Buckets at least four times the look-back (at most a quarter of rows copied), and at least an hour."""
    return max(4 * halo_us, hours(1))


def with_halo(df: DataFrame, ts: str, halo_us: int, bucket_us: int | None = None) -> DataFrame:
    """Add ``_bucket`` and ``_halo``; rows within ``halo_us`` of the next bucket's start are copied into it."""
    size = bucket_us or default_bucket(halo_us)
    if halo_us > size:
        raise ValueError("the look-back must not exceed the bucket size")
    b = bucket_of(ts, size)
    next_start = (b + 1) * F.lit(size)
    copies = F.when(epoch_micros(ts) >= next_start - F.lit(halo_us),
                    F.array(F.struct(b.alias("b"), F.lit(False).alias("h")),
                            F.struct((b + 1).alias("b"), F.lit(True).alias("h")))) \
        .otherwise(F.array(F.struct(b.alias("b"), F.lit(False).alias("h"))))
    return (df.withColumn("_copies", copies)
            .withColumn("_copy", F.explode("_copies"))
            .withColumn(BUCKET, F.col("_copy.b")).withColumn(HALO, F.col("_copy.h"))
            .drop("_copies", "_copy"))


def series_window(key: str | list[str], order: list[str]) -> Window:
    return Window.partitionBy(*([key] if isinstance(key, str) else key), BUCKET).orderBy(*order)


def carry_previous(df: DataFrame, key: str, ts: str, tiebreak: str, cols: list[str],
                   bucket_us: int = hours(24), halo_us: int = 0) -> DataFrame:
    """Add ``prev_<col>`` for ``ts`` and each of ``cols``: the values of the key's previous row
    in (ts, tiebreak) order, null for its first row.

    With ``halo_us`` the rows stay as :func:`with_halo` deals them, so that
    windows over each bucket can look back without moving them again.
    """
    fields = [ts, tiebreak] + [c for c in cols if c not in (ts, tiebreak)]
    b = df.withColumn(BUCKET, bucket_of(ts, bucket_us))
    row = F.struct(*[F.col(c) for c in fields])
    last = (b.groupBy(key, BUCKET).agg(F.max(row).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET)))
            .select(key, BUCKET, "_carry"))
    if halo_us:
        b = with_halo(df, ts, halo_us, bucket_us)
    w = Window.partitionBy(key, BUCKET).orderBy(ts, tiebreak)
    out = b.join(last, [key, BUCKET], "left").withColumn("_prev", F.coalesce(F.lag(row).over(w), F.col("_carry")))
    for c in [ts] + cols:
        out = out.withColumn(f"prev_{c}", F.col(f"_prev.{c}"))
    return out.drop("_prev", "_carry", *([] if halo_us else [BUCKET]))


def fill_forward(df: DataFrame, key: str, ts: str, tiebreak: str, col: str, out: str,
                 bucket_us: int = hours(24)) -> DataFrame:
    """Add ``out``: the latest non-null ``col`` at or before each row of the key, in (ts, tiebreak) order.

    Inside a (key, bucket) partition a running ``last`` does it; a bucket
    without a value so far takes the latest value of earlier buckets, from
    one aggregate row per key and bucket.
    """
    b = df.withColumn(BUCKET, bucket_of(ts, bucket_us))
    per_bucket = (b.groupBy(key, BUCKET)
                  .agg(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(ts, tiebreak))).alias("_b_last"))
                  .withColumn("_carry", F.last("_b_last", ignorenulls=True).over(
                      Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)))
                  .select(key, BUCKET, "_carry"))
    w = Window.partitionBy(key, BUCKET).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (b.join(per_bucket, [key, BUCKET], "left")
            .withColumn(out, F.coalesce(F.last(col, ignorenulls=True).over(w), F.col("_carry")))
            .drop("_carry", BUCKET))
