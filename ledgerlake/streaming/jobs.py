"""Start the continuous jobs on a landing folder and read their results.

Each ``run_*`` function starts a stream over ``landing`` with its outputs and
state under ``work_dir`` (a folder in the shared checkpoint location), waits
until the files present have been processed (``availableNow``) and returns
the final table.  Run again on the same folders, a stream resumes from its
checkpoint and processes only files it has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.streaming import ingest, stateful, store


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return store.join_path(work_dir, name), store.join_path(work_dir, "_checkpoints", name)


def run_feed_ingest(spark: SparkSession, landing: str, work_dir: str, period: tuple[dt.date, dt.date],
                    with_reports: bool = False) -> DataFrame:
    """Ingest the landed feed files; optionally keep the alert and turnover reports up to date too."""
    out, ckpt = _paths(work_dir, "ingest")
    hook = None
    if with_reports:
        def hook(facts: DataFrame, batch_id: int) -> None:
            facts = facts.select(*stateful.REPORT_ROW)
            stateful.card_alert_batch(facts, batch_id, store.join_path(work_dir, "card_alerts", "state"),
                                      {kind: store.join_path(work_dir, kind, "alerts") for kind in ("multi_city", "amount_probing")})
            stateful.turnover_batch(facts, batch_id, store.join_path(work_dir, "turnover", "state"),
                                    store.join_path(work_dir, "turnover", "totals"))
    q = ingest.start_feed_ingest(spark, landing, out, ckpt, period, on_facts=hook)
    q.awaitTermination()
    return ingest.ingested_facts(spark, out)


def multi_city_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return stateful.final_snapshot(spark, store.join_path(work_dir, "multi_city", "alerts")).select(
        "card_num", "alert_day", "alert_ts")


def amount_probing_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return stateful.final_snapshot(spark, store.join_path(work_dir, "amount_probing", "alerts")).select(
        "card_num", "alert_day", "alert_ts")


def daily_turnover(spark: SparkSession, work_dir: str) -> DataFrame:
    return stateful.final_snapshot(spark, store.join_path(work_dir, "turnover", "totals")).select(
        "trans_day", "oper_type", "oper_result", "transactions", "amount", "cards")


def run_raw_upload_ingest(spark: SparkSession, landing: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    out, ckpt = _paths(work_dir, "raw")
    ingest.start_raw_upload_ingest(spark, landing, out, ckpt).awaitTermination()
    rows = store.read_batches(spark, store.join_path(out, "rows")).drop("batch_id")
    bad = store.read_batches(spark, store.join_path(out, "quarantine"))
    return rows, (bad.drop("batch_id") if bad is not None else None)


def run_case_upsert(spark: SparkSession, landing: str, work_dir: str) -> DataFrame:
    target, ckpt = _paths(work_dir, "cases")
    stream = (spark.readStream.schema(
        "case_id bigint, trans_id string, card_num string, opened_at timestamp_ntz, closed_at timestamp_ntz, "
        "outcome string, channel string, note string").option("maxFilesPerTrigger", 8).parquet(landing))
    q = (stream.writeStream.foreachBatch(lambda df, i: stateful.case_upsert_batch(df, i, target))
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    return stateful.final_snapshot(spark, target).select("trans_id", "case_id", "outcome", "opened_at", "closed_at")
