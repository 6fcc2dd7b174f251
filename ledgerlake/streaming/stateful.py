"""Stateful continuous reports over the ingested facts.

Each report keeps its state as snapshot tables written per micro-batch in
the checkpoint folder (see ``ledgerlake.streaming.store``), so a restarted
stream continues from the last finished batch and a re-run batch rewrites
its own snapshot.  Rows arrive at most ``lateness`` after the latest
transaction seen; state older than that bound (plus the rule's look-back) is
dropped.

* card alerts (multi-city, amount probing): the state holds each card's
  recent rows, once for all kinds of alerts.  A batch recomputes the alerts of
  every (card, day) its rows can change -- the days from a new row to the end
  of the rule's look-back after it -- and replaces those keys in the alert
  table, so a late row that splits an earlier pair also withdraws its alert.
* daily turnover: totals per (day, type, result) are updated with each
  batch's deltas; distinct cards use a state of (group, card) pairs kept only
  for days that can still receive rows.
* case upsert: the target keeps, per transaction, the case with the latest
  opened_at (ties: larger case_id); replaying cases changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.operators import fraud
from ledgerlake.schemas import FRAUD_AMOUNT_PROBING, FRAUD_MULTI_CITY, SUM_TYPE
from ledgerlake.session import checkpoint
from ledgerlake.streaming import store

ALERT_ROW = ["trans_id", "card_num", "trans_date", "terminal_city", "oper_result", "amt"]
REPORT_ROW = ALERT_ROW + ["oper_type"]


ALERT_KINDS = {"multi_city": FRAUD_MULTI_CITY, "amount_probing": FRAUD_AMOUNT_PROBING}


def card_alerts_of(rows: DataFrame) -> DataFrame:
    """The latest hit of each kind, card and day; the rows are moved and sorted once for all kinds."""
    return (fraud.window_rule_hits(rows, ["card_num"]).groupBy("fraud_type", "card_num", F.to_date("trans_date").alias("alert_day"))
            .agg(F.max("trans_date").alias("alert_ts")))


def card_alert_batch(new_rows: DataFrame, batch_id: int, state_path: str, alerts_paths: dict[str, str],
                     lateness: dt.timedelta = dt.timedelta(days=3),
                     look_back: dt.timedelta = dt.timedelta(hours=1)) -> None:
    """Update the alert table of each kind in ``alerts_paths`` with one batch of new facts."""
    spark = new_rows.sparkSession
    new = new_rows.select(*ALERT_ROW)
    prev_state = store.latest_batch(spark, state_path, before=batch_id)
    combined = new if prev_state is None else prev_state.select(*ALERT_ROW).unionByName(new)
    key = ["card_num", "alert_day"]
    found = checkpoint(card_alerts_of(combined))
    # A hit and the rows that decide it lie within the look-back, so a new row changes no later hits.
    days = F.array_distinct(F.array(F.to_date("trans_date"), F.to_date(F.col("trans_date") + F.lit(look_back))))
    touched = new.select("card_num", F.explode(days).alias("alert_day"))
    for kind, alerts_path in alerts_paths.items():
        alerts = found.where(F.col("fraud_type") == ALERT_KINDS[kind]).select(*key, "alert_ts", F.lit(True).alias("_fresh"))
        prev_alerts = store.latest_batch(spark, alerts_path, before=batch_id)
        if prev_alerts is not None:
            alerts = alerts.unionByName(prev_alerts.withColumn("_fresh", F.lit(False)))
        # Few days of a card have an alert, so only these are looked for among the new rows.
        changed = touched.join(alerts, key, "left_semi").distinct().withColumn("_touched", F.lit(True))
        alerts = alerts.join(changed, key, "left").where(F.col("_fresh") == F.coalesce("_touched", F.lit(False)))
        store.write_batch(alerts.select(*key, "alert_ts"), alerts_path, batch_id)
    newest = combined.agg(F.max("trans_date").alias("m")).first()["m"]
    state = combined
    if newest is not None:
        keep_from = dt.datetime.combine(newest.date() - lateness - dt.timedelta(days=1), dt.time()) - look_back
        state = combined.where(F.col("trans_date") >= F.lit(keep_from).cast("timestamp_ntz"))
    store.write_batch(state, state_path, batch_id)


def turnover_batch(new_rows: DataFrame, batch_id: int, state_path: str, totals_path: str,
                   lateness: dt.timedelta = dt.timedelta(days=3)) -> None:
    """Add one batch of new facts to the daily turnover totals.

    Groups are joined on one struct key, so a null type or result is a group
    of its own (struct equality treats null fields as equal).  The batch is
    summed per group and card in one pass; the rest works on these sums.
    """
    spark = new_rows.sparkSession
    group = ["trans_day", "oper_type", "oper_result"]
    g = F.struct(*group).alias("_g")
    sums = checkpoint(new_rows.withColumn("trans_day", F.to_date("trans_date")).groupBy(g, "card_num")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt")))
    delta = sums.groupBy("_g").agg(F.sum("n").alias("d_tx"), F.sum("amt").cast(SUM_TYPE).alias("d_amt"))
    pairs = sums.select("_g", "card_num")
    prev_pairs = store.latest_batch(spark, state_path, before=batch_id)
    new_pairs = pairs if prev_pairs is None else pairs.join(prev_pairs, ["_g", "card_num"], "left_anti")
    new_pairs = checkpoint(new_pairs)
    d_cards = new_pairs.groupBy("_g").agg(F.count(F.lit(1)).alias("d_cards"))
    delta = delta.join(d_cards, "_g", "left")
    prev = store.latest_batch(spark, totals_path, before=batch_id)
    if prev is None:
        totals = delta.select("_g", F.col("d_tx").cast("long").alias("transactions"), F.col("d_amt").alias("amount"),
                              F.coalesce("d_cards", F.lit(0)).cast("long").alias("cards"))
    else:
        j = prev.select(F.struct(*group).alias("_g"), "transactions", "amount", "cards").join(delta, "_g", "full_outer")
        add_amt = F.when(F.col("amount").isNull(), F.col("d_amt")).when(F.col("d_amt").isNull(), F.col("amount")) \
            .otherwise(F.col("amount") + F.col("d_amt"))
        totals = j.select("_g",
                          (F.coalesce("transactions", F.lit(0)) + F.coalesce("d_tx", F.lit(0))).cast("long")
                          .alias("transactions"),
                          add_amt.cast(SUM_TYPE).alias("amount"),
                          (F.coalesce("cards", F.lit(0)) + F.coalesce("d_cards", F.lit(0))).cast("long").alias("cards"))
    store.write_batch(totals.select("_g.*", "transactions", "amount", "cards"), totals_path, batch_id)
    all_pairs = new_pairs if prev_pairs is None else prev_pairs.unionByName(new_pairs)
    newest = sums.agg(F.max("_g.trans_day").alias("m")).first()["m"]
    if newest is not None:
        all_pairs = all_pairs.where(F.col("_g.trans_day") >= F.lit(newest - lateness - dt.timedelta(days=1)))
    store.write_batch(all_pairs, state_path, batch_id)


def case_upsert_batch(cases: DataFrame, batch_id: int, target_path: str) -> None:
    spark = cases.sparkSession
    best = F.max(F.struct("opened_at", "case_id", "outcome", "closed_at")).alias("_c")
    incoming = (cases.where(F.col("trans_id").isNotNull()).groupBy("trans_id").agg(best))
    prev = store.latest_batch(spark, target_path, before=batch_id)
    if prev is not None:
        prev_s = prev.select("trans_id", F.struct("opened_at", "case_id", "outcome", "closed_at").alias("_c"))
        incoming = incoming.unionByName(prev_s).groupBy("trans_id").agg(F.max("_c").alias("_c"))
    target = incoming.select("trans_id", F.col("_c.case_id").alias("case_id"), F.col("_c.outcome").alias("outcome"),
                             F.col("_c.opened_at").alias("opened_at"), F.col("_c.closed_at").alias("closed_at"))
    store.write_batch(target, target_path, batch_id)


def final_snapshot(spark, path: str) -> DataFrame:
    """The table as left by the last finished batch."""
    last = store.latest_batch(spark, path, before=1 << 62)
    if last is None:
        raise ValueError(f"no batch has been written to {path}")
    return last
