"""Surrogate keys equal a global row_number and do not depend on partitioning."""

from pyspark.sql import Window, functions as F

from ledgerlake.operators.keys import assign_keys


def test_keys_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"), F.col("id"))
    expected = {r.k: r.rn for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("rn")).collect()}
    for parts in (1, 3, 16):
        got = {r.k: r.key for r in assign_keys(df.repartition(parts), ["k"], "key", start=101).collect()}
        assert got == {k: v + 100 for k, v in expected.items()}
