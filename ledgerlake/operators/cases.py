"""Fraud investigation cases checked against loaded transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.schemas import SUCCESS, SUM_TYPE


def transaction_labels(cases: DataFrame) -> DataFrame:
    """Per trans_id: the outcome of its closed case with the latest closed_at (ties: larger case_id)."""
    closed = cases.where(F.col("trans_id").isNotNull() & F.col("outcome").isNotNull())
    return (closed.groupBy("trans_id")
            .agg(F.max(F.struct(F.col("closed_at"), F.col("case_id"), F.col("outcome"))).alias("_s"))
            .select("trans_id", F.col("_s.outcome").alias("label")))


def case_label_conflicts(cases: DataFrame) -> DataFrame:
    multi = (cases.where(F.col("trans_id").isNotNull()).groupBy("trans_id")
             .agg(F.count(F.lit(1)).alias("cases"),
                  F.count_if(F.col("outcome") == "fraud").alias("fraud_cases"),
                  F.count_if(F.col("outcome") == "legit").alias("legit_cases"),
                  F.count_if(F.col("outcome").isNull()).alias("open_cases"))
             .where(F.col("cases") >= 2))
    return (multi.join(transaction_labels(cases), "trans_id", "left")
            .select("trans_id", "cases", "fraud_cases", "legit_cases", "open_cases",
                    F.col("label").alias("final_outcome")))


def case_to_transaction_match(cases: DataFrame, loaded: DataFrame) -> DataFrame:
    facts = loaded.select("trans_id", F.col("card_num").alias("_fact_card"), "trans_date")
    j = cases.select("case_id", "trans_id", "card_num").join(facts, "trans_id", "left")
    status = (F.when(F.col("trans_id").isNull(), "no_trans_id")
              .when(F.col("_fact_card").isNull(), "unknown_trans_id")
              .when(~F.col("_fact_card").eqNullSafe(F.col("card_num")), "card_mismatch")
              .otherwise("matched"))
    return j.select("case_id", status.alias("status"),
                    F.when(F.col("_fact_card").isNotNull(), F.col("trans_date")).alias("trans_date"))


def common_point_of_compromise(cases: DataFrame, loaded: DataFrame, days: int = 30,
                               min_cards: int = 2) -> DataFrame:
    """Terminals used successfully by at least ``min_cards`` fraud cards in the ``days`` before their fraud began.

    A card's fraud start is the earliest loaded transaction named by its
    fraud cases, else its earliest fraud case opening.  The per-card start is
    a small aggregate joined to the card's transactions.
    """
    fraud = cases.where(F.col("outcome") == "fraud").select("card_num", "trans_id", "opened_at")
    named = (fraud.join(loaded.select("trans_id", F.col("trans_date").alias("_named_ts")), "trans_id", "left")
             .groupBy("card_num")
             .agg(F.min("_named_ts").alias("_named"), F.min("opened_at").alias("_opened")))
    starts = named.select("card_num", F.coalesce("_named", "_opened").alias("fraud_start"))
    window = (F.col("trans_date") >= F.col("fraud_start") - F.expr(f"INTERVAL {days} DAYS")) \
        & (F.col("trans_date") < F.col("fraud_start"))
    exposed = (loaded.where(F.col("oper_result") == SUCCESS)
               .select("card_num", "terminal", "trans_date")
               .join(starts, "card_num")
               .where(window)
               .groupBy("terminal").agg(F.count_distinct("card_num").alias("exposed"))
               .where(F.col("exposed") >= min_cards))
    all_cards = loaded.groupBy("terminal").agg(F.count_distinct("card_num").alias("all_cards"))
    return (exposed.join(all_cards, "terminal")
            .select("terminal", "exposed", "all_cards",
                    (F.col("exposed") / F.col("all_cards")).cast("double").alias("share")))


def rule_precision_by_label(hits: DataFrame, cases: DataFrame) -> DataFrame:
    """Per fraud type: distinct hit transactions, how many are labelled, fraud and legit, and precision."""
    h = hits.select("fraud_type", "trans_id").where(F.col("trans_id").isNotNull()).distinct()
    j = h.join(transaction_labels(cases), "trans_id", "left")
    return (j.groupBy("fraud_type")
            .agg(F.count(F.lit(1)).alias("hits"), F.count("label").alias("labelled"),
                 F.count_if(F.col("label") == "fraud").alias("fraud"),
                 F.count_if(F.col("label") == "legit").alias("legit"))
            .withColumn("precision", F.when(F.col("labelled") > 0,
                                            F.col("fraud") / F.col("labelled")).cast("double")))


def investigation_worklist(hits: DataFrame, cases: DataFrame, loaded: DataFrame, holders: DataFrame) -> DataFrame:
    """Cards with fraud hits that no case has taken up, with the holder to contact.

    A case takes up the transaction that it names or, naming none, all of its
    card's transactions up to its opening.
    """
    named = cases.where(F.col("trans_id").isNotNull()).select("trans_id").distinct()
    by_card = (cases.where(F.col("trans_id").isNull()).groupBy("card_num")
               .agg(F.max("opened_at").alias("_opened")))
    waiting = (hits.where(F.col("trans_id").isNotNull()).groupBy("trans_id", "card_num", F.col("fraud_dt").alias("trans_date"))
               .agg(F.collect_set("fraud_type").alias("types"))
               .join(named, "trans_id", "left_anti")
               .join(by_card, "card_num", "left")
               .where(F.col("_opened").isNull() | (F.col("_opened") < F.col("trans_date"))))
    return (waiting.join(loaded.select("trans_id", "amt"), "trans_id")
            .groupBy("card_num")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort("types"))))).alias("fraud_types"),
                 F.min("trans_date").alias("first_hit"), F.max("trans_date").alias("last_hit"),
                 F.sum("amt").cast(SUM_TYPE).alias("amount"))
            .join(holders, "card_num", "left"))


def earlier_cases(cases: DataFrame) -> DataFrame:
    """Per case with a card and an opening time: how many cases of its card were opened before it.

    Counts of whole days are summed first, so a window holds one card's cases of one day.
    """
    dated = cases.where(F.col("card_num").isNotNull() & F.col("opened_at").isNotNull()).withColumn("_day", F.to_date("opened_at"))
    before = Window.partitionBy("card_num").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("card_num", "_day").agg(F.count(F.lit(1)).alias("_n")).withColumn("_earlier", F.sum("_n").over(before))
    same_day = F.rank().over(Window.partitionBy("card_num", "_day").orderBy("opened_at")) - 1
    return (dated.withColumn("_same_day", same_day).join(days, ["card_num", "_day"])
            .select("case_id", (F.coalesce("_earlier", F.lit(0)) + F.col("_same_day")).alias("earlier_cases")))


def case_dossiers(cases: DataFrame, hits: DataFrame, loaded: DataFrame, holders: DataFrame) -> DataFrame:
    """Each case with its disputed transaction, the rules that this one hit, the card's holder, the
    number of earlier cases, and what the card did in the 24 hours up to the transaction.

    A case without a loaded transaction shows the hours up to its opening.
    Card activity is matched by card and day, so only two days are compared.
    """
    types = (hits.where(F.col("trans_id").isNotNull()).groupBy("trans_id")
             .agg(F.array_sort(F.collect_set("fraud_type")).alias("fraud_types")))
    about = (cases.select("case_id", "card_num", "trans_id", "opened_at")
             .join(loaded.select("trans_id", "trans_date", "amt", "terminal"), "trans_id", "left")
             .join(types, "trans_id", "left"))
    until = F.coalesce("trans_date", "opened_at")
    asked = about.select("case_id", "card_num", until.alias("_until"),
                         F.explode(F.array(F.to_date(until), F.date_sub(F.to_date(until), 1))).alias("_day"))
    values = ["trans_id", "trans_date", "terminal", "amt", "oper_result"]
    near = (asked.join(loaded.select("card_num", F.to_date("trans_date").alias("_day"), *values), ["card_num", "_day"])
            .where(F.col("trans_date").between(F.col("_until") - F.expr("INTERVAL 24 HOURS"), F.col("_until")))
            .groupBy("case_id").agg(F.array_sort(F.collect_list(F.struct("trans_date", *[v for v in values if v != "trans_date"]))).alias("_seen"))
            .select("case_id", F.transform("_seen", lambda row: F.struct(*[row[v].alias(v) for v in values])).alias("activity")))
    found = (about.join(holders, "card_num", "left").join(earlier_cases(cases), "case_id", "left").join(near, "case_id", "left"))

    def or_none(column: str) -> Column:
        return F.coalesce(column, F.array().cast(found.schema[column].dataType)).alias(column)

    return found.select(
        "case_id", "card_num", "trans_id", "trans_date", "amt", "terminal",
        or_none("fraud_types"), "passport", "fio", "phone",
        F.coalesce("earlier_cases", F.lit(0)).cast("long").alias("earlier_cases"), or_none("activity"))
