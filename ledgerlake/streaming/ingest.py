"""Continuous ingest of feed files and raw upload files.

Files arrive in a landing folder, one file per feed file, in ascending name
order.  A micro-batch takes up to ``files_per_batch`` whole files; a file's
rows are validated together, and within a batch the files keep their order
(conflicts are checked per file and id, and an id loads from its earliest
file), so a batch of several files gives the same rows as one file at a time:

* feed rows: the warehouse rules are checked, rejected rows go to the
  quarantine with their rule names, exact repeats collapse, and ids already
  appended by an earlier batch are skipped (anti-join on ``trans_id`` against
  the facts of earlier batches).  Facts are appended partitioned by
  transaction day.
* raw lines: parsed into typed rows; unparsable lines go to the quarantine.

Progress lives in the stream's checkpoint; outputs are batch-addressed
(``ledgerlake.streaming.store``), so stopping and restarting the job at any
point gives the same final rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import quality
from ledgerlake.schemas import STAGED_COLUMNS, STAGED_SCHEMA
from ledgerlake.session import checkpoint
from ledgerlake.sources import csv_feed
from ledgerlake.streaming import store


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    return (spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def ingest_feed_batch(batch: DataFrame, batch_id: int, facts_path: str, quarantine_path: str,
                      period: tuple[dt.date, dt.date]) -> DataFrame:
    """Validate one batch, quarantine rejects and append the new facts; returns the appended rows.

    Only rows whose id comes again, in the batch or in earlier facts, are
    moved and compared; all others are checked and written where they are read.
    """
    spark = batch.sparkSession
    batch = batch.select(*STAGED_COLUMNS).persist()
    ids = batch.select("trans_id")
    earlier = store.read_batches(spark, facts_path, before=batch_id)
    marks = checkpoint(quality.repeat_marks(ids if earlier is None else ids.unionByName(earlier.select("trans_id"))))
    alone, repeated = quality.checked_parts(batch, *period, marks)
    if earlier is not None:
        known = quality.mark_repeated(earlier.select("trans_id"), marks).where("_repeated").select("trans_id", F.lit(True).alias("_known"))
        repeated = (repeated.join(known, "trans_id", "left")
                    .withColumn(quality.FIRST_COL, F.col(quality.FIRST_COL) & F.col("_known").isNull()).drop("_known"))
    rows = alone.unionByName(checkpoint(repeated))  # both tables are written from one comparison
    store.write_batch(quality.split_valid(rows)[1], quarantine_path, batch_id)
    new = rows.where(quality.FIRST_COL).select(*STAGED_COLUMNS).withColumn("trans_day", F.to_date("trans_date"))
    store.write_batch(new, facts_path, batch_id, ["trans_day"])
    batch.unpersist()
    appended = store.read_batches(spark, facts_path, only=batch_id)
    return appended if appended is not None else new.limit(0).withColumn("batch_id", F.lit(batch_id).cast("long"))


def start_feed_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      period: tuple[dt.date, dt.date], on_facts=None, trigger_once: bool = True) -> StreamingQuery:
    """Start the continuous feed ingest; ``on_facts(df, batch_id)`` sees each batch's appended facts."""
    facts = store.join_path(out_dir, "facts")
    quarantine = store.join_path(out_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        appended = ingest_feed_batch(batch, batch_id, facts, quarantine, period)
        if on_facts is not None:
            on_facts(appended.drop("batch_id", "trans_day"), batch_id)

    writer = feed_stream(spark, landing).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    facts = store.read_batches(spark, store.join_path(out_dir, "facts"))
    if facts is None:
        return spark.createDataFrame([], STAGED_SCHEMA)
    return facts.select(*STAGED_COLUMNS)


def start_raw_upload_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                            trigger_once: bool = True) -> StreamingQuery:
    """Parse raw upload lines continuously into typed rows and a quarantine of bad lines."""
    rows_path = store.join_path(out_dir, "rows")
    quarantine = store.join_path(out_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_feed.parse_feed_lines(batch).cache()
        store.write_batch(parsed.where(F.col("reason").isNull()).drop("reason", "line"), rows_path, batch_id)
        store.write_batch(parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line"),
                          quarantine, batch_id)
        parsed.unpersist()

    stream = (spark.readStream.schema("source_file string, line_no bigint, line string")
              .option("maxFilesPerTrigger", 8).parquet(landing))
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()
