"""The four fraud rules of the daily report, in two readings for the time-window rules.

Every rule works on keyed facts whose card, account, client and terminal
versions are those bound when the row was loaded, and returns report rows ``(fraud_dt, passport, fio, phone, fraud_type, report_dt)``
plus the hit transaction (``trans_id``, ``card_num``) for later use.

The time-window rules only read facts after ``D 00:00`` minus their window:
a pair or run that ends on ``D`` and spans less than the window cannot start
earlier, so the cut is exact and keeps the rule to about one day of facts.
Each rule looks for hits first (``*_hits``, one row per hit and rule); the card
holder is attached to the hits alone, once for all rules of a report.
``*_all_days`` variants compute every day of the period in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.columns import file_day
from ledgerlake.functions.time import epoch_micros, hours, minutes, ts_lit
from ledgerlake.operators.series import BUCKET, HALO, series_window, with_halo
from ledgerlake.schemas import (
    DECLINE, FRAUD_AMOUNT_PROBING, FRAUD_EXPIRED_CONTRACT, FRAUD_EXPIRED_PASSPORT,
    FRAUD_MULTI_CITY, REPORT_COLUMNS, SUCCESS,
)

HIT_COLUMNS = ["trans_id", "card_num"] + REPORT_COLUMNS


def report_day(loaded: DataFrame) -> DataFrame:
    """One row: the date of the latest loaded transaction."""
    return loaded.agg(F.to_date(F.max("trans_date")).alias("report_day"))


def resolve_day(loaded: DataFrame, day: dt.date | None) -> dt.date:
    if day is not None:
        return day
    return report_day(loaded).first()["report_day"]


def default_report_ts(day: dt.date) -> dt.datetime:
    """Report time when none is given: the end of the report day."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def _window(facts: DataFrame, day: dt.date, before_us: int) -> DataFrame:
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(microseconds=before_us)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return facts.where((F.col("trans_date") > ts_lit(start)) & (F.col("trans_date") < ts_lit(end)))


def _on_day(day: dt.date):
    return F.to_date("trans_date") == F.lit(day)


def _report(hits: DataFrame, label: str, report_ts: dt.datetime, fraud_dt: str = "trans_date") -> DataFrame:
    return hits.select("trans_id", "card_num", F.col(fraud_dt).alias("fraud_dt"), "passport", "fio", "phone",
                       F.lit(label).alias("fraud_type"), ts_lit(report_ts).alias("report_dt"))


def _of_its_day():
    return F.to_date("trans_date") == F.col("report_day")


def _labelled(hits: DataFrame, label) -> DataFrame:
    """What a report needs of each hit, ``fraud_type`` included."""
    return hits.select("report_day", "trans_id", "card_num", "card_key", "trans_date", label.alias("fraud_type"))


def _with_report_day(facts: DataFrame, day: dt.date) -> DataFrame:
    return facts.withColumn("report_day", F.lit(day))


def _day_report(wh, hits: DataFrame, report_ts: dt.datetime) -> DataFrame:
    """The report rows of one day's hits."""
    return wh.with_holder(hits).select("trans_id", "card_num", F.col("trans_date").alias("fraud_dt"), "passport", "fio", "phone",
                                       "fraud_type", ts_lit(report_ts).alias("report_dt"))


# ---- document rules -------------------------------------------------------------
def _expired_hits(wh, facts: DataFrame) -> DataFrame:
    """Facts of their report day whose bound versions had an expired passport or an ended contract by then.

    Only the two dates of each card version are joined to the facts, once for both rules.
    """
    dates = wh.holders.select("card_key", "valid_to", "passport_valid_to")
    broken = F.array_compact(F.array(
        F.when(F.col("passport_valid_to") <= F.col("report_day"), F.lit(FRAUD_EXPIRED_PASSPORT)),
        F.when(F.col("valid_to") <= F.col("report_day"), F.lit(FRAUD_EXPIRED_CONTRACT))))
    found = facts.where(_of_its_day()).select("report_day", "trans_id", "card_num", "card_key", "trans_date").join(dates, "card_key")
    return _labelled(found.withColumn("_type", F.explode(broken)), F.col("_type"))


def _expired_on(wh, day: dt.date) -> DataFrame:
    return _expired_hits(wh, _with_report_day(_window(wh.fact_keyed, day, 0), day))


def expired_passport(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Transactions on ``day`` by a client whose bound version's passport expired (on or before ``day``)."""
    return _day_report(wh, _expired_on(wh, day).where(F.col("fraud_type") == FRAUD_EXPIRED_PASSPORT), report_ts)


def expired_contract(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Transactions on ``day`` on an account whose bound version's contract ended on or before ``day``."""
    return _day_report(wh, _expired_on(wh, day).where(F.col("fraud_type") == FRAUD_EXPIRED_CONTRACT), report_ts)


# ---- multi-city -----------------------------------------------------------------
def _changes_city(w) -> Column:
    return ((F.lag("terminal_city").over(w) != F.col("terminal_city"))
            & (epoch_micros("trans_date") - epoch_micros(F.lag("trans_date").over(w)) < hours(1)))


def _city_pairs(facts: DataFrame, partition: str) -> DataFrame:
    """Rows whose previous row of the same card differs in city and lies less than an hour before.

    The card's series is split into time buckets with a one-hour halo, so a
    hot card is spread over many tasks and every pair is still seen.
    """
    h = with_halo(facts, "trans_date", hours(1))
    w = series_window(partition, ["trans_date", "trans_id"])
    return h.withColumn("_hit", ~F.col(HALO) & _changes_city(w)).where(F.col("_hit")).drop("_hit", BUCKET, HALO)


def _latest_hit_per(hits: DataFrame, group: list[str]) -> DataFrame:
    """One hit per group: the row with the latest (trans_date, trans_id)."""
    w = Window.partitionBy(*group).orderBy(F.col("trans_date").desc(), F.col("trans_id").desc())
    return hits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _multi_city_on(wh, day: dt.date) -> DataFrame:
    facts = wh.with_city(_window(wh.fact_keyed, day, hours(1)))
    pairs = _city_pairs(facts, "card_num").where(_on_day(day))
    return _labelled(_with_report_day(_latest_hit_per(pairs, ["card_num"]), day), F.lit(FRAUD_MULTI_CITY))


def multi_city(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Cards with consecutive transactions in different cities under an hour apart, the later on ``day``."""
    return _day_report(wh, _multi_city_on(wh, day), report_ts)


# ---- amount probing -------------------------------------------------------------
def _ends_probing(w) -> Column:
    cond = F.col("oper_result") == SUCCESS
    for i in (1, 2, 3):
        cond = cond & (F.lag("oper_result", i).over(w) == DECLINE)
    amounts = [F.lag("amt", i).over(w) for i in (3, 2, 1)] + [F.col("amt")]
    for a, b in zip(amounts, amounts[1:]):
        cond = cond & (a > b)
    return cond & (epoch_micros("trans_date") - epoch_micros(F.lag("trans_date", 3).over(w)) < minutes(20))


def _probing_hits(facts: DataFrame, partition: str) -> DataFrame:
    """A success right after three declines with strictly falling amounts, all within 20 minutes."""
    h = with_halo(facts, "trans_date", minutes(20))
    cond = ~F.col(HALO) & _ends_probing(series_window(partition, ["trans_date", "trans_id"]))
    return h.withColumn("_hit", cond).where(F.col("_hit")).drop("_hit", BUCKET, HALO)


def _probing_on(wh, day: dt.date) -> DataFrame:
    hits = _probing_hits(_window(wh.fact_keyed, day, minutes(20)), "card_num").where(_on_day(day))
    return _labelled(_with_report_day(_latest_hit_per(hits, ["card_num"]), day), F.lit(FRAUD_AMOUNT_PROBING))


def amount_probing(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Cards with a success on ``day`` right after three declines with falling amounts."""
    return _day_report(wh, _probing_on(wh, day), report_ts)


def window_rule_hits(facts: DataFrame, series: list[str]) -> DataFrame:
    """Rows that hit a time-window rule, once for each rule, with ``fraud_type``; the facts are moved once, with the longer look-back."""
    h = with_halo(facts, "trans_date", hours(1))
    w = series_window(series, ["trans_date", "trans_id"])
    kinds = F.array_compact(F.array(F.when(_changes_city(w), F.lit(FRAUD_MULTI_CITY)), F.when(_ends_probing(w), F.lit(FRAUD_AMOUNT_PROBING))))
    return h.withColumn("_kinds", kinds).where(~F.col(HALO)).withColumn("fraud_type", F.explode("_kinds")).drop("_kinds", BUCKET, HALO)


def _series_hits(wh, facts: DataFrame, series: list[str]) -> DataFrame:
    """Hits of both time-window rules for every report day."""
    hits = window_rule_hits(wh.with_city(facts), series).where(_of_its_day())
    return _labelled(_latest_hit_per(hits, ["card_num", "report_day", "fraud_type"]), F.col("fraud_type"))


# ---- literal readings over card versions ------------------------------------------
def close_neighbours(wh, day: dt.date, gap_us: int) -> DataFrame:
    """Rows of ``(D - gap, D + 1)`` whose previous or next row of the same card version is under ``gap`` away."""
    rows = _window(wh.fact_keyed, day, gap_us)
    return _close(rows, gap_us)


def _close(rows: DataFrame, gap_us: int) -> DataFrame:
    w = Window.partitionBy("card_key").orderBy("trans_date", "trans_id")
    t = epoch_micros("trans_date")
    nxt = epoch_micros(F.lead("trans_date").over(w)) - t
    prv = t - epoch_micros(F.lag("trans_date").over(w))
    return (rows.withColumn("_next_gap", nxt).withColumn("_prev_gap", prv)
            .where((F.col("_next_gap") < gap_us) | (F.col("_prev_gap") < gap_us)))


def _attribute_card_version(wh, hits: DataFrame) -> DataFrame:
    """Follow a card version to its account and client versions for passport, name and phone."""
    cards = wh.card_history.select("card_key", "account_key", "card_num")
    accounts = wh.account_history.select("account_key", "client_key")
    from ledgerlake.functions.columns import fio

    clients = wh.client_history.select("client_key", F.col("passport_num").alias("passport"), "phone",
                                       fio().alias("fio"))
    return hits.join(cards, "card_key").join(accounts, "account_key").join(clients, "client_key")


def multi_city_literal(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Literal reading: two or more cities with the same count of close rows on one card version.

    It misses cities A, A, B and flags A, A in the morning with B, B at night;
    kept for comparison with reports made under that reading.
    """
    rows = _close(_window(wh.fact_keyed, day, hours(1)), hours(1))
    terms = wh.terminal_history.select("terminal_key", "terminal_city")
    rows = rows.join(terms, "terminal_key")
    per_city = rows.groupBy("card_key", "terminal_city").agg(
        F.count(F.lit(1)).alias("n"), F.max("trans_date").alias("t"))
    per_n = per_city.groupBy("card_key", "n").agg(F.sum("n").alias("total"), F.max("t").alias("t"))
    hits = (per_n.where(F.col("total") > F.col("n")).groupBy("card_key")
            .agg(F.max("t").alias("trans_date")))
    hits = _attribute_card_version(wh, hits).withColumn("trans_id", F.lit(None).cast("string"))
    return _report(hits, FRAUD_MULTI_CITY, report_ts)


def amount_probing_literal(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """Literal reading: a card version's whole recent series is a falling run of declines ending in a success.

    Any other transaction of the card version near the run hides it; kept for
    comparison with reports made under that reading.
    """
    first = _window(wh.fact_keyed, day, minutes(20))
    wfull = Window.partitionBy("card_key").orderBy("trans_date", "trans_id")
    t = epoch_micros("trans_date")
    first = (first.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("card_key")))
             .withColumn("_gap", epoch_micros(F.lead("trans_date").over(wfull)) - t))
    kept = _close(first, minutes(20)).where(F.col("_n") > 3)
    wr = Window.partitionBy("card_key")
    kept = (kept
            .withColumn("_s", F.sum("_gap").over(wr.orderBy("trans_date")))
            .withColumn("_rd", F.dense_rank().over(wr.orderBy("trans_date")))
            .withColumn("_ra", F.dense_rank().over(wr.orderBy(F.col("amt").desc_nulls_first())))
            .withColumn("_rr", F.dense_rank().over(wr.orderBy(F.col("oper_result").asc_nulls_last()))))
    passes = (((F.col("_s") < minutes(20)) & (F.col("_rd") != F.col("_n")) & (F.col("_rd") == F.col("_ra"))
               & (F.col("_rr") == 1))
              | ((F.col("_rd") == F.col("_n")) & (F.col("_rd") == F.col("_ra")) & (F.col("_rr") == 2)))
    groups = (kept.where(passes).groupBy("card_key")
              .agg(F.count(F.lit(1)).alias("_passing"), F.first("_n").alias("_n"),
                   F.max("trans_date").alias("trans_date"))
              .where(F.col("_passing") == F.col("_n")))
    hits = _attribute_card_version(wh, groups).withColumn("trans_id", F.lit(None).cast("string"))
    return _report(hits, FRAUD_AMOUNT_PROBING, report_ts)


def fraud_report(wh, day: dt.date, report_ts: dt.datetime) -> DataFrame:
    """All four rules for ``day``: only hits dated ``day``; several rules per transaction give several rows."""
    return _day_report(wh, _expired_on(wh, day).unionByName(_multi_city_on(wh, day)).unionByName(_probing_on(wh, day)), report_ts)


def facts_of_days(wh) -> DataFrame:
    """All facts with the day whose report they belong to."""
    return wh.fact_keyed.withColumn("report_day", F.to_date("trans_date"))


def facts_when_issued(wh) -> DataFrame:
    """What each day's report had to go by when first issued: facts of files named up to that day.

    The last hour of the day before belongs to a day's report too, so its
    facts are copied; a card's facts are one series for each report day.
    """
    day = F.to_date("trans_date")
    days = F.when(F.hour("trans_date") == 23, F.array(day, F.date_add(day, 1))).otherwise(F.array(day))
    return wh.fact_keyed.withColumn("report_day", F.explode(days)).where(file_day("source_file") <= F.col("report_day"))


def fraud_report_all_days(wh, report_ts_of_day, facts: DataFrame | None = None, series: tuple[str, ...] = ("card_num",)) -> DataFrame:
    """The daily report of every day of the period in one pass, with ``report_day``; ``series`` tells which facts follow each other."""
    facts = facts_of_days(wh) if facts is None else facts
    hits = _expired_hits(wh, facts).unionByName(_series_hits(wh, facts, list(series)))
    return wh.with_holder(hits).select(
        "report_day", "trans_id", "card_num", F.col("trans_date").alias("fraud_dt"), "passport", "fio", "phone", "fraud_type",
        report_ts_of_day(F.col("report_day")).alias("report_dt"))


def report_revisions(wh) -> DataFrame:
    """Hits that each day's report gained or lost after it was first issued, because transactions came late."""
    key = ["report_day", "fraud_dt", "passport", "fio", "phone", "fraud_type"]

    def counted(facts: DataFrame, sign: int, *series: str) -> DataFrame:
        return fraud_report_all_days(wh, lambda d: d, facts, series).select(*key, F.lit(sign).alias("n"))

    changed = (counted(facts_of_days(wh), 1, "card_num").unionByName(counted(facts_when_issued(wh), -1, "card_num", "report_day"))
               .groupBy(*key).agg(F.sum("n").alias("n")).where(F.col("n") != 0))
    return changed.select(*key, F.when(F.col("n") > 0, "added").otherwise("withdrawn").alias("change"), F.abs("n").alias("hits"))
