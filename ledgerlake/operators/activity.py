"""Activity reports over loaded transactions: turnover, terminals, cities, clients and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.columns import norm_city
from ledgerlake.functions.time import epoch_micros, hours, minutes
from ledgerlake.operators.series import HALO, carry_previous, fill_forward, series_window, with_halo
from ledgerlake.schemas import DECLINE, PAYMENT, SUCCESS, SUM_TYPE, WITHDRAWAL


def _sum_amt(cond=None):
    c = F.col("amt") if cond is None else F.when(cond, F.col("amt"))
    return F.sum(c).cast(SUM_TYPE)


def daily_turnover(loaded: DataFrame) -> DataFrame:
    """Per day, operation type and result: transactions, amount (null when all null) and distinct cards."""
    return (loaded.groupBy(F.to_date("trans_date").alias("trans_day"), "oper_type", "oper_result")
            .agg(F.count(F.lit(1)).alias("transactions"), _sum_amt().alias("amount"),
                 F.count_distinct("card_num").alias("cards")))


def terminal_decline_rates(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy("terminal")
            .agg(F.count("oper_result").alias("attempts"),
                 F.count_if(F.col("oper_result") == DECLINE).alias("declines"),
                 F.count_distinct("card_num").alias("cards"))
            .withColumn("decline_rate", F.when(F.col("attempts") > 0,
                                               F.col("declines") / F.col("attempts")).cast("double"))
            .select("terminal", "attempts", "declines", "decline_rate", "cards"))


def city_daily_activity(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy(norm_city().alias("city"), F.to_date("trans_date").alias("trans_day"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("card_num").alias("cards"),
                 F.coalesce(_sum_amt(F.col("oper_result") == SUCCESS), F.lit(0).cast(SUM_TYPE)).alias("amount")))


def top_terminals_by_turnover(loaded: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` terminals by successful turnover in each city (ties: smaller terminal id first)."""
    per = (loaded.where((F.col("oper_result") == SUCCESS) & F.col("amt").isNotNull())
           .groupBy(norm_city().alias("city"), "terminal").agg(_sum_amt().alias("turnover")))
    w = Window.partitionBy("city").orderBy(F.col("turnover").desc(), F.col("terminal"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("city", F.col("rank").cast("int"), "terminal", "turnover"))


def client_activity_profile(loaded: DataFrame) -> DataFrame:
    spend = F.col("oper_type").isin(PAYMENT, WITHDRAWAL) & (F.col("oper_result") == SUCCESS)
    return (loaded.groupBy("client")
            .agg(F.count_distinct("card_num").alias("cards"), F.count_distinct("account_num").alias("accounts"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("oper_result") == DECLINE).alias("declines"),
                 F.coalesce(_sum_amt(spend), F.lit(0).cast(SUM_TYPE)).alias("spent"),
                 F.min("trans_date").alias("first_trans"), F.max("trans_date").alias("last_trans"),
                 F.count_distinct(norm_city()).alias("cities")))


def daily_fact_partitions(loaded: DataFrame) -> DataFrame:
    return (loaded.groupBy(F.to_date("trans_date").alias("trans_day"))
            .agg(F.count(F.lit(1)).alias("rows"), _sum_amt().alias("amount"),
                 F.count_distinct("source_file").alias("files")))


def amount_outliers(loaded: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Transactions above the card's mean plus ``sigmas`` population standard deviations.

    Card statistics are a grouped aggregate (partial sums per task), joined
    back on the card, so a hot card is never gathered into one task.
    """
    rows = loaded.where(F.col("amt").isNotNull())
    stats = (rows.groupBy("card_num")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col("amt").cast("double")).alias("card_mean"),
                  F.stddev_pop(F.col("amt").cast("double")).alias("card_std"))
             .where(F.col("_n") >= min_rows))
    return (rows.join(stats, "card_num")
            .where(F.col("amt").cast("double") > F.col("card_mean") + sigmas * F.col("card_std"))
            .select("trans_id", "card_num", "amt", "card_mean", "card_std"))


def impossible_travel_pairs(loaded: DataFrame) -> DataFrame:
    """Consecutive card transactions in different cities (trimmed, lower-cased) under an hour apart."""
    h = with_halo(loaded.select("trans_id", "card_num", "trans_date", "terminal_city"), "trans_date", hours(1))
    w = series_window("card_num", ["trans_date", "trans_id"])
    city = norm_city()
    pairs = (h.withColumn("_city", city)
             .withColumn("first_trans_id", F.lag("trans_id").over(w))
             .withColumn("first_city", F.lag("_city").over(w))
             .withColumn("_prev_ts", F.lag("trans_date").over(w))
             .where(~F.col(HALO) & (F.col("first_city") != F.col("_city"))
                    & (epoch_micros("trans_date") - epoch_micros("_prev_ts") < hours(1))))
    return pairs.select("card_num", "first_trans_id", F.col("trans_id").alias("second_trans_id"),
                        "first_city", F.col("_city").alias("second_city"),
                        F.floor((epoch_micros("trans_date") - epoch_micros("_prev_ts")) / 1_000_000)
                        .cast("long").alias("gap_seconds"))


def velocity_bursts(loaded: DataFrame, uses: int = 5, within_us: int = minutes(10)) -> DataFrame:
    """Transactions ending a burst: ``uses`` or more uses of the card in (t - 10 min, t]."""
    h = with_halo(loaded.select("trans_id", "card_num", "trans_date"), "trans_date", within_us)
    w = (Window.partitionBy("card_num", "_bucket").orderBy(epoch_micros("trans_date"))
         .rangeBetween(-(within_us - 1), 0))
    return (h.withColumn("n", F.count(F.lit(1)).over(w))
            .where(~F.col(HALO) & (F.col("n") >= uses))
            .select("trans_id", "card_num", "trans_date", F.col("n").cast("long")))


def card_account_moves(loaded: DataFrame) -> DataFrame:
    """Each transaction whose account differs from the card's previous transaction's."""
    prev = carry_previous(loaded.select("trans_id", "card_num", "trans_date", "account_num"),
                          "card_num", "trans_date", "trans_id", ["account_num"])
    return (prev.where(F.col("prev_account_num").isNotNull() & (F.col("prev_account_num") != F.col("account_num")))
            .select("card_num", F.col("trans_date").alias("changed_at"), "trans_id",
                    F.col("prev_account_num").alias("from_account"), F.col("account_num").alias("to_account")))


def card_sessions(loaded: DataFrame, gap_us: int = minutes(30)) -> DataFrame:
    """Sessions of a card: maximal runs with at most ``gap`` between consecutive transactions.

    A row starts a session when the card's previous row (found across time
    buckets) is more than the gap before it; each row belongs to the latest
    start at or before it, filled forward across buckets.
    """
    base = loaded.select("trans_id", "card_num", "trans_date", "oper_result", "amt")
    prev = carry_previous(base, "card_num", "trans_date", "trans_id", [])
    flagged = prev.withColumn(
        "_start", F.when(F.col("prev_trans_date").isNull()
                         | (epoch_micros("trans_date") - epoch_micros("prev_trans_date") > gap_us),
                         F.col("trans_date")))
    sess = fill_forward(flagged, "card_num", "trans_date", "trans_id", "_start", "session_start")
    return (sess.groupBy("card_num", "session_start")
            .agg(F.max("trans_date").alias("session_end"), F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("oper_result") == DECLINE).alias("declines"), _sum_amt().alias("amount")))
