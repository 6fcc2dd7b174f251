"""Time-bucketed card windows give the same answers as one window per card."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from ledgerlake.functions.time import epoch_micros, hours, minutes
from ledgerlake.operators.series import HALO, carry_previous, fill_forward, series_window, with_halo


def _rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    data = []
    for i in range(n):
        card = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(1, 30)}"
        ts = base + dt.timedelta(seconds=rnd.randint(0, 6 * 24 * 3600))
        if rnd.random() < 0.05 and data:
            ts = data[-1][2]  # equal times happen
        data.append((f"t{i:05d}", card, ts, rnd.choice(["A", "B", "C"])))
    return spark.createDataFrame(data, "trans_id string, card string, ts timestamp_ntz, city string")


def test_halo_lag_equals_plain_lag(spark):
    df = _rows(spark)
    w = Window.partitionBy("card").orderBy("ts", "trans_id")
    plain = df.withColumn("p", F.lag("trans_id").over(w)).withColumn("pts", F.lag("ts").over(w)) \
        .where(epoch_micros("ts") - epoch_micros("pts") < hours(1)).select("trans_id", "p")
    h = with_halo(df, "ts", hours(1), bucket_us=hours(2))
    wb = series_window("card", ["ts", "trans_id"])
    bucketed = h.withColumn("p", F.lag("trans_id").over(wb)).withColumn("pts", F.lag("ts").over(wb)) \
        .where(~F.col(HALO) & (epoch_micros("ts") - epoch_micros("pts") < hours(1))).select("trans_id", "p")
    assert sorted(plain.collect()) == sorted(bucketed.collect())


def test_carry_previous_and_fill_forward(spark):
    df = _rows(spark)
    w = Window.partitionBy("card").orderBy("ts", "trans_id")
    plain = df.withColumn("prev_city", F.lag("city").over(w)).select("trans_id", "prev_city")
    got = carry_previous(df, "card", "ts", "trans_id", ["city"], bucket_us=hours(6)).select("trans_id", "prev_city")
    assert sorted(plain.collect()) == sorted(got.collect())
    marked = df.withColumn("mark", F.when(F.col("city") == "A", F.col("trans_id")))
    plain_ff = marked.withColumn("ff", F.last("mark", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).select("trans_id", "ff")
    got_ff = fill_forward(marked, "card", "ts", "trans_id", "mark", "ff", bucket_us=hours(6)).select("trans_id", "ff")
    assert sorted(plain_ff.collect()) == sorted(got_ff.collect())


def test_range_count_with_halo(spark):
    df = _rows(spark)
    w = Window.partitionBy("card").orderBy(epoch_micros("ts")).rangeBetween(-(minutes(10) - 1), 0)
    plain = df.withColumn("n", F.count(F.lit(1)).over(w)).select("trans_id", "n")
    h = with_halo(df, "ts", minutes(10))
    wb = Window.partitionBy("card", "_bucket").orderBy(epoch_micros("ts")).rangeBetween(-(minutes(10) - 1), 0)
    got = h.withColumn("n", F.count(F.lit(1)).over(wb)).where(~F.col(HALO)).select("trans_id", "n")
    assert sorted(plain.collect()) == sorted(got.collect())


def test_features_look_back_across_weeks(spark):
    from ledgerlake.operators.model import features
    from tests.helpers import feed_df, feed_row

    # Made-up transactions around the turn of a week (Thursday, 00:00), with a gap of two weeks.
    times = [dt.datetime(2025, 3, 5, 22), dt.datetime(2025, 3, 5, 23, 30), dt.datetime(2025, 3, 6, 0, 10),
             dt.datetime(2025, 3, 6, 0, 20), dt.datetime(2025, 3, 21, 12)]
    found = features(feed_df(spark, [feed_row(str(i), t, amt=f"{100 - i}.00") for i, t in enumerate(times)]))
    rows = {r["trans_id"]: r for r in found.collect()}
    assert [rows[str(i)]["uses_last_hour"] for i in range(5)] == [1, 1, 2, 3, 1]
    assert [rows[str(i)]["amt_drop"] for i in range(5)] == [0, 1, 1, 1, 1]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1
