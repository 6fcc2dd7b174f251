"""Approximate and sampled summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.session import checkpoint


def approx_distinct_cards_per_terminal(loaded: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct cards per terminal: near exact for few cards, within about 2 % for many."""
    sketches = loaded.groupBy("terminal").agg(F.hll_sketch_agg("card_num", lg_k).alias("_cards"))
    return sketches.select("terminal", F.coalesce(F.hll_sketch_estimate("_cards"), F.lit(0)).cast("double").alias("cards_estimate"))


def approx_amount_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per operation type (rank error about 1/accuracy)."""
    rows = loaded.where(F.col("amt").isNotNull() & F.col("oper_type").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("oper_type").agg(q.alias("_q"))
            .select("oper_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_terminals(loaded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``min_share`` of all rows.

    Counts per terminal are combined map-side, so even a terminal holding a
    third of the rows costs one partial count per task; the share is then
    exact, which satisfies any tolerance.
    """
    counts = checkpoint(loaded.groupBy("terminal").agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n").alias("t")).first()["t"] or 0
    return (counts.withColumn("share_estimate", (F.col("_n") / F.lit(max(total, 1))).cast("double"))
            .where(F.col("share_estimate") >= min_share)
            .select("terminal", "share_estimate"))


def review_sample_by_day(loaded: DataFrame, p: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible ``p`` sample per (day, result) stratum; empty strata give their smallest id.

    The choice of a row depends only on ``seed`` and its ``trans_id``
    (xxhash64), so reruns and repartitioning pick the same rows.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("trans_id")), F.lit(1_000_000)) < int(p * 1_000_000)
    rows = (loaded.select("trans_id", F.to_date("trans_date").alias("trans_day"), "oper_result", "card_num", "amt")
            .withColumn("_chosen", drawn))
    strata = (rows.groupBy("trans_day", "oper_result")
              .agg(F.count_if("_chosen").alias("_k"), F.min("trans_id").alias("_first")))
    fallback = strata.where(F.col("_k") == 0).select(
        F.col("_first").alias("trans_id"), F.lit(True).alias("_fallback"))
    picked = rows.join(fallback, "trans_id", "left")
    return (picked.where(F.col("_chosen") | F.col("_fallback").isNotNull())
            .select("trans_id", "trans_day", "oper_result", "card_num", "amt"))
